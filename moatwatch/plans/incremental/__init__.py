"""Tables updated incrementally as complete exports arrive, without reprocessing earlier ones."""

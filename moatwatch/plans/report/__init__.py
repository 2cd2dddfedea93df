"""Per-export attack reports: section builders, record assembly and the job that writes them."""

"""A blocked Bloom filter stored as a DataFrame, so that it scales to any size.

Each value sets a few bits in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Building aggregates by word index and probing joins on it; hashing
distributes both evenly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, xxhash64

from moatwatch.operators.joins import lookup

# Two values per word and eight bits per value give a false positive rate of about 1 in 3,000.
_VALUES_PER_WORD = 2
_BITS_PER_VALUE = 8


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bits(column: str) -> Column:
    one = lit(1).cast("bigint")
    mask = lit(0).cast("bigint")
    for salt in range(_BITS_PER_VALUE):
        position = xxhash64(column, lit(salt)).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, position))
    return mask


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with no false negatives and few false positives. Stores no raw values."""

    words: DataFrame
    num_words: int

    @classmethod
    def build(cls, members: DataFrame, column: str) -> "BloomFilter":
        """Build a filter sized for ``members``, which should be distinct."""
        num_words = members.count() // _VALUES_PER_WORD + 1
        by_word = members.groupBy(_word_index(column, num_words).alias("word"))
        return cls(by_word.agg(bit_or(_bits(column)).alias("bits")), num_words)

    def to_table(self) -> DataFrame:
        """Serialize the filter to a DataFrame that can be persisted."""
        return self.words.withColumn("num_words", lit(self.num_words).cast("bigint"))

    @classmethod
    def from_table(cls, table: DataFrame) -> "BloomFilter":
        """Restore a filter from the output of ``to_table``."""
        first_row = table.select("num_words").first()
        return cls(
            table.select("word", "bits"), first_row.num_words if first_row else 1
        )

    def screen(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add a flag that is true for every member and false for nearly all other values."""
        mask = _bits(column)
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        probes = df.withColumn("_word", _word_index(column, self.num_words))
        joined = lookup(probes, self.words.toDF("_word", "_bits"), ["_word"], "left")
        return joined.select(*df.columns, might_contain.alias(name))

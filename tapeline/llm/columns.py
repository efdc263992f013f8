"""Text column expressions and helpers for passing input columns through an operator."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def word_count(text: Column) -> Column:
    """Return the number of whitespace-delimited words as a long."""
    return F.size(split_words(text)).cast("long")


def let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, length: int) -> Column:
    """Return the XXH64 hash (seed 42) of each shingle of `length` space-joined words, preserving order and duplicates.

    Text with fewer words yields a single shingle of all its words. Text with no words yields an empty array.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", *[F.get(words, start + k) for k in range(length)])
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(split_words(text), hash_shingles)


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array using binary search. Return 0 if either input is null."""
    highest_bit = F.ceil(F.log2(F.greatest(F.size(sorted_array), F.lit(1)))).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )


def long_array(values: list[int]) -> Column:
    """Build a constant array from a single JSON literal to avoid creating one expression per element."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def row_order(df: DataFrame) -> Column:
    """Return a sort key that follows write order for a Parquet directory and the current row order otherwise.

    Spark reads the largest files in a directory first, so a sorted table is read back out of order. The write order
    is recovered from the task id and file counter in each file name, plus the row index within the file.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        task_id, file_no = (
            F.regexp_extract(metadata["file_name"], regex, 1)
            for regex in (r"^part-(\d+)", r"-c(\d+)\.")
        )
        fields = {
            "task": task_id.try_cast("int"),
            "turn": file_no.try_cast("int"),
            "row": metadata["row_index"],
        }
        write_order = F.struct(*[field.alias(name) for name, field in fields.items()])
        df.select(write_order)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return write_order


def placeholder_names(df: DataFrame) -> list[str]:
    """Return the placeholder names that `alias_to_placeholders` assigns to the input columns."""
    return [f"_own{index}" for index in range(len(df.columns))]


def alias_to_placeholders(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Rename the input columns to placeholders and append `working_columns`, avoiding name collisions."""
    return df.select("*", *working_columns.values()).toDF(
        *placeholder_names(df), *working_columns
    )


def restore_column_names(
    df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Restore the column names of `original_df`. Each added column replaces one of the same name or is appended."""
    lower_names = [name.lower() for name in original_df.columns]
    restored_columns = [
        (
            F.col(lower_name)
            if lower_name in added_columns
            else F.col(placeholder).alias(name)
        )
        for placeholder, name, lower_name in zip(
            placeholder_names(original_df), original_df.columns, lower_names
        )
    ]
    return df.select(
        *restored_columns, *[name for name in added_columns if name not in lower_names]
    )

"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def with_doc_aggregate(
    docs_df: DataFrame, findings_df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, str]:
    """Aggregate `findings_df` by `doc_id` with `agg_expr` and left join it to `docs_df`.

    Returns the joined DataFrame and the name of the new column, which is null for unmatched rows.
    """
    name = unique_column_name(docs_df, "findings")
    joined_df = docs_df.join(
        findings_df.groupBy("doc_id").agg(agg_expr.alias(name)), "doc_id", "left"
    )
    return joined_df.select(*map(_quote_identifier, docs_df.columns), name), name


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def filter_most_frequent(counts_df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Filter on `count_col` using the lowest power-of-two threshold that keeps at most `limit` rows.

    Unlike a top-k, this collects only a histogram to the driver. `counts_df` is evaluated twice.
    """
    bit_length = F.length(F.bin(count_col))
    cumulative_rows = 0
    for num_bits, num_rows in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.filter(F.col(count_col) >= 1 << num_bits)
    return counts_df


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_per_class: int,
    max_text_bytes: int,
) -> DataFrame:
    """Return a deterministic stratified training sample with `doc_id`, `text` and `label` columns.

    For each class (0 and 1), selects the `max_per_class` ids with the lowest hashes, then drops
    those whose text is null or longer than `max_text_bytes`. Ids are deduplicated, keeping the
    highest label. Other label values and null ids are ignored.
    """
    valid_labels_df = (
        labels_df.filter(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    negatives_df, positives_df = (
        valid_labels_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        docs_df.select("doc_id", "text")
        .filter(F.octet_length("text") <= max_text_bytes)
        .join(F.broadcast(negatives_df.union(positives_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.ranking import top_n_per_group
from closebell.operators.sampling import hash_sample
from closebell.sources.workspace import materialize

MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_STRATUM = 32


def alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Give all columns except ``input_cols`` temporary aliases to avoid name collisions."""
    return docs.toDF(
        *(
            _passthrough_alias(i, name, input_cols)
            for i, name in enumerate(docs.columns)
        )
    )


def restore_passthrough_columns(
    rows: DataFrame, docs: DataFrame, /, **results: Column
) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)``: select the columns of ``docs``, then ``results``.

    A result column replaces an input column of the same name, keeping its position.
    """
    unaliased_names = [
        name
        for i, name in enumerate(docs.columns)
        if _passthrough_alias(i) not in rows.columns
    ]
    replaced_names = {name.lower() for name in docs.columns} & set(results)
    restored_cols = [
        (
            results[name.lower()].alias(name.lower())
            if name.lower() in replaced_names
            else F.col(
                name if name in unaliased_names else _passthrough_alias(i)
            ).alias(name)
        )
        for i, name in enumerate(docs.columns)
    ]
    new_cols = [
        column.alias(name)
        for name, column in results.items()
        if name not in replaced_names
    ]
    return rows.select(*restored_cols, *new_cols)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct computed from ``text`` as top-level columns."""
    rows = alias_passthrough_columns(docs, "text").withColumn("result", struct)
    field_names = rows.schema["result"].dataType.names
    return restore_passthrough_columns(
        rows, docs, **{name: F.col("result")[name] for name in field_names}
    )


def with_surrogate_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Alias the passthrough columns and add a non-null surrogate key (``id``, ``tag``).

    Rows share a key only if they match on ``doc_id`` and ``content_cols``, so results can be
    joined back even when ids are null or duplicated.
    """
    key_cols = {
        "id": F.expr("coalesce(CAST(doc_id AS BIGINT), 0)"),
        "tag": F.xxhash64(
            *(
                part
                for name in ("doc_id", *content_cols)
                for part in _null_safe_hash_inputs(name)
            )
        ),
    }
    return alias_passthrough_columns(docs, "doc_id", *content_cols).withColumns(
        key_cols
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough.

    Broadcasting avoids shuffling the texts on the other side of a join; otherwise both sides are
    shuffled.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def sample_by_hash(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows with the lowest ``key`` hashes.

    Rows are prefiltered so that each task does not send ``max_rows`` rows to the final limit task.
    """
    candidates = hash_sample(rows, [key], (2 * max_rows + 100) / max(rows.count(), 1))
    return candidates.orderBy(F.xxhash64(key), *rows.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, per_label: bool = False
) -> DataFrame:
    """Materialize ``text`` and ``label`` for up to ``max_docs`` documents, overall or per label.

    ``labels`` has ``doc_id`` and ``label``. Documents are sampled by a hash of their id, so the
    sample is deterministic. Rows with a null id, label or text are dropped, and a document
    appears once per distinct label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    if per_label:
        num_strata = max(max_docs // ROWS_PER_STRATUM, 1)
        group_keys = ["label", f"pmod(xxhash64(doc_id), {num_strata})"]
        sampled = top_n_per_group(
            valid_labels,
            group_keys,
            ["xxhash64(doc_id)"],
            max_docs // num_strata,
            "place",
        )
    else:
        sampled = sample_by_hash(valid_labels, "doc_id", max_docs)
    sampled = broadcast_if_small(
        materialize(sampled.select("doc_id", "label").distinct())
    )
    texts = docs.select("doc_id", "text").dropna().join(sampled, "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def _passthrough_alias(
    index: int, name: str = "", input_cols: tuple[str, ...] = ()
) -> str:
    return name if name.lower() in input_cols else f"_given_{index}"


def _null_safe_hash_inputs(name: str) -> tuple[Column, Column]:
    """Return a null indicator along with the column, because Spark's hash functions skip nulls."""
    return F.isnull(name), F.col(name)

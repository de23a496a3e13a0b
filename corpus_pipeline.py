"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including any extra ones. Edge cases are handled as described in :mod:`viewloom.llm`: null text is
treated as empty, rows with a null id are dropped, and rows are deduplicated by id.

Usage: ``python corpus_pipeline.py run DATA_DIR OUTPUT_DIR``
"""

from pyspark.sql import DataFrame, SparkSession

from viewloom.cli import main
from viewloom.llm.decontamination import drop_contaminated
from viewloom.llm.jobs import read_table, toxicity_model
from viewloom.llm.line_dedup import drop_duplicate_lines
from viewloom.llm.packing import pack_batches, write_batches
from viewloom.llm.runtime import SESSION_SETTINGS, checkpoint_and_clean_shuffle
from viewloom.llm.simhash import drop_near_duplicates
from viewloom.sources.output import JobOutput


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels table. Empty texts are kept."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Documents left empty are not dropped."""
    return drop_duplicate_lines(docs, min_length=10, min_documents=2)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark table. An empty benchmark drops none."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into padded batches. An empty text yields one EOS token."""
    return pack_batches(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Returns the batches, which are written to ``batches`` alongside the cleaned ``documents.parquet``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = JobOutput(spark, output_dir)
    *filters, last_filter, packing = (stage for _, stage in STAGES)
    for stage in filters:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir))
    docs = output.parquet("documents.parquet", last_filter(spark, docs, sf_dir))
    return write_batches(packing(spark, docs, sf_dir), output)


def run_and_index(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned documents and their training batches, and return the batch metadata."""
    return run(spark, sf_dir, output_dir).drop("input_ids")


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run_and_index}, settings=SESSION_SETTINGS))

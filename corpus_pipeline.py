"""Preprocess a text corpus: quality filtering, line and document deduplication, decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <input directory> <output directory>

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. The first stage drops null and blank texts.
Null IDs sort last, and the third stage keeps one copy of each duplicate row.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.decontamination import drop_contaminated
from lendwright.llm.frames import unwrap_with_results
from lendwright.llm.line_chunks import remove_repeated_chunks
from lendwright.llm.near_duplicates import drop_near_duplicates
from lendwright.llm.piece_model import PieceModel
from lendwright.llm.pieces import decode, encode
from lendwright.llm.plans import read_table
from lendwright.llm.quality import fit_quality
from lendwright.llm.sketches import Similarity
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.runtime import application


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and filter them with it. Null and blank texts are dropped."""
    return fit_quality(docs).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents left blank by the removal."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.expr(
            "if(removed_chunks > 0, length(text), row.n_chars)"
        )
    return unwrap_with_results(
        deduped_df.filter(r"removed_chunks = 0 or text rlike r'\S'"), **column_updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` (null for null text), and ``round_trips`` (whether decoding restores the text)."""
    model = PieceModel.load()
    decoded_df = decode(
        encode(docs.select("text", F.struct("*").alias("row")), model), model
    )
    return unwrap_with_results(
        decoded_df,
        ids=F.col("ids"),
        n_tokens=F.array_size("ids"),
        round_trips=F.expr("decoded <=> row.text"),
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    with application("corpus-pipeline") as session:
        run(session, arguments.tables).write.parquet(arguments.output)

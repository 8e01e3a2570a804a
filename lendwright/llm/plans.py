"""Query plans that run the corpus operators on Parquet tables: documents, labels, benchmark, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.capture_index import CaptureIndex
from lendwright.llm.decontamination import mark_contamination
from lendwright.llm.line_chunks import remove_repeated_chunks
from lendwright.llm.near_duplicates import find_near_duplicates
from lendwright.llm.neighbours import GraphIndex
from lendwright.llm.piece_model import PieceModel
from lendwright.llm.pieces import decode, encode
from lendwright.llm.quality import fit_quality
from lendwright.llm.sketches import Similarity
from lendwright.llm.substrings import remove_repeated_passages
from lendwright.llm.toxicity import fit_toxicity_model
from lendwright.llm.url_filters import apply_url_rules
from lendwright.llm.warc import read_records, write_archives
from lendwright.runtime import scratch_path

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(
        _texts(spark, data_dir), Similarity(words=3, percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then read the records back by URL and return their metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = scratch_path(spark, "archive")
    index = CaptureIndex.build(
        write_archives(pages, f"{archive_dir}/warc"), f"{archive_dir}/index"
    )
    return read_records(index.captures_of(pages), index).selectExpr(
        "page_id",
        "bigint(length(payload)) as payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of the documents for evaluation."""
    docs = _texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return mark_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load()
    return decode(encode(_texts(spark, data_dir), model), model).selectExpr(
        "doc_id",
        "ids",
        "array_size(ids) as n_tokens",
        "decoded <=> text as round_trips",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag. Does not read the labels table."""
    docs = _texts(spark, data_dir)
    return fit_quality(docs).score(docs).drop("text")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

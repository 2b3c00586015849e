"""From raw documents to shards for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Every stage handles nulls, duplicate rows and empty input.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.llm.corpus import read_documents, read_table, materialize_and_cleanup
from touchledger.llm.decontamination import decontaminate
from touchledger.llm.mixing import mix_sources, compute_sampling_rates
from touchledger.llm.queries import SHARDS, TOXICITY_THRESHOLD, toxicity_model
from touchledger.llm.sharding import shard_by_curve, write_shards
from touchledger.llm.simhash import drop_near_duplicates
from touchledger.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity_model(spark, sf_dir).reject(docs, TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with its lowest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same expected size, weighting each source (including null) by the square root of its size."""
    packed_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return mix_sources(packed_df, compute_sampling_rates(docs)).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``curve_index``, ``shard`` and ``slot`` columns. Each copy of a document gets its own slot."""
    return shard_by_curve(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_folder", help="a new folder for the shards and their manifest"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus_folder), args.output_folder).orderBy(
        "shard"
    ).show()


if __name__ == "__main__":
    main()

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve their input columns, including extra ones. Every stage accepts an empty
table, texts are never truncated, and ids may be null or duplicated.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.frames import releasing_shuffles, load_or_compute
from starloom.llm.language import filter_by_language_score, train_language_model
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.queries import default_tokenizer, read_table
from starloom.llm.repeats import remove_repeats
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.staging import new_staging_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labeled rows and keep texts that are likely in a known language.

    Texts that are null or contain no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings, respecting character boundaries, and update ``n_chars``.

    Documents left blank by the removal are dropped. Texts without duplicates, including nulls, are unchanged.
    """
    # Temporarily rename columns by position so they cannot collide with the result columns.
    renamed_df = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    id_col, text_col = (
        renamed_df.columns[docs.columns.index(name)] for name in ("doc_id", "text")
    )
    deduped_df = remove_repeats(
        renamed_df, length=200, id_col=id_col, text_col=text_col, whole_characters=True
    )
    text = col("kept").cast("string")
    is_modified = size("spans") > 0
    updates = {"text": text, "n_chars": length(text)}
    columns = (
        (
            when(is_modified, updates[name].cast(dtype)).otherwise(col(temp_name))
            if name in updates
            else temp_name
        )
        for (name, dtype), temp_name in zip(
            docs.dtypes, renamed_df.columns, strict=True
        )
    )
    return (
        deduped_df.filter(~is_modified | text.rlike(r"\S"))
        .select(*columns)
        .toDF(*docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a ``benchmark`` item's five-word shingles. Null texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), threshold=0.8, shingle_words=5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into chunks that pack into 1,024-token sequences. A null text yields only its separator."""
    return pack_documents(docs, default_tokenizer(), window=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet under the stage name.

    Checkpoints go to ``work_dir``, or to a new directory in the shared staging area. Pass the ``work_dir`` of an
    interrupted run to resume after its last completed stage; the input tables must not have changed since.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_dir or new_staging_path(spark, "corpus")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = load_or_compute(
                spark,
                f"{work_dir}/{name}",
                str(sf_dir),
                partial(stage, spark, docs, sf_dir),
            )
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(
        run(spark, options.tables, options.work), window=1024
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()

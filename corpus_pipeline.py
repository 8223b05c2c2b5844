"""From raw documents to token ids: drop toxic and unidentifiable texts and near duplicates, mix, and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. Stage outputs are
materialized as Parquet in shared scratch storage, so losing an executor never recomputes an earlier stage.
:func:`build`, which runs when this file is executed as a script, retains them so it can also resume after an
application failure.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import language, mixing, queries, simhash, toxicity
from tillhouse.llm.tables import CORPUS_TABLES, read_corpus
from tillhouse.session import build_session
from tillhouse.sources.folders import Location, materialize

_COLUMNS = CORPUS_TABLES["documents"]
_INPUT_NOTE = "_input"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts. Falls back to a built-in word list if there are no labels."""
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs.select(*_COLUMNS), model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no corpus language. Fill null ``lang`` with the prediction."""
    return language.filter_by_language(
        docs.select(*_COLUMNS), queries.language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, the one with the smallest id, even with duplicate rows or ids."""
    return simhash.drop_near_duplicates(docs.select(*_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the mixture config. Each may be omitted, included once or repeated across epochs."""
    return mixing.sample_mixture(docs, queries.MIXTURE_CONFIG).select(*_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded bytes. A null text produces no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Like :func:`run`, but write each stage's result to ``output/<number>-<name>`` and return row counts by stage.

    Assuming atomic renames, a stage's directory appears only once it is complete. A rerun resumes at the first
    stage with no output. Raises ``ValueError`` if ``output`` was created from a different ``data_dir``.
    """
    output_dir = Location(spark, output)
    if not (output_dir / _INPUT_NOTE).exists():
        output_dir.publish_text(_INPUT_NOTE, data_dir)
    if (recorded_data_dir := (output_dir / _INPUT_NOTE).read_text()) != data_dir:
        raise ValueError(
            f"{output} was begun from {recorded_data_dir}; give {data_dir} an output of its own"
        )

    docs = read_corpus(spark, data_dir, "documents")
    row_counts = {}
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = output_dir / f"{stage_number}-{name}"
        if not stage_dir.exists():
            _write_atomically(
                stage(spark, docs, data_dir), output_dir / "_drafts", stage_dir
            )
        docs = spark.read.parquet(stage_dir.path)
        row_counts[name] = docs.count()
    return row_counts


def _write_atomically(
    rows: DataFrame, staging_root: Location, target: Location
) -> None:
    staging_dir = staging_root.new_folder()
    try:
        rows.write.parquet((staging_dir / "rows").path)
        (staging_dir / "rows").move_to(target)
    finally:
        staging_dir.remove()


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="gets a folder for each stage; name it again to resume",
    )
    args = parser.parse_args()
    for name, row_count in build(
        build_session("corpus-pipeline"), args.data_dir, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()

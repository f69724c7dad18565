import re

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import sorted_rows, edge_case_rows, generate_text, table
from tillmart.errors import ConfigurationError
from tillmart.llm.training_set import build_training_set
from tillmart.sources import files
from tillmart.sources.scratch import get_checkpoint_dir, stash
from tillmart.sources.workspace import Workspace

ITEM = generate_text(900, 25)
PASSAGE = generate_text(901, 60)
LONG = generate_text(902, 4000)


def write_tables(spark, folder, rows):
    docs = table(spark, rows, lang=["xx"] * len(rows), source=[None] * len(rows))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(folder / "documents.parquet"))
    table(spark, [(0, ITEM)], id_column="item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return spark.read.parquet(str(folder / "documents.parquet"))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input and each stage's output for a synthetic corpus with a case per stage."""
    dirty_rows = [
        (200, generate_text(200, 200).replace(" ", " ### ")),
        (201, LONG),
        (202, LONG),
        (203, f"{LONG} again"),
        (204, f"{generate_text(204, 80)} one {PASSAGE} two"),
        (205, f"{PASSAGE} three {generate_text(205, 80)}"),
        (206, PASSAGE),
        (207, f"{generate_text(207, 80)} {ITEM} {generate_text(208, 30)}"),
    ]
    clean_rows = [
        (doc_id, generate_text(doc_id, 100 + doc_id)) for doc_id in range(100, 160)
    ]
    folder = tmp_path_factory.mktemp("corpus")
    tables = [
        write_tables(spark, folder, [*edge_case_rows(), *clean_rows, *dirty_rows])
    ]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stash(stage(spark, tables[-1], str(folder))))
    return tables


def test_each_stage_drops_only_its_target_documents(results):
    ids = [{row.doc_id for row in docs.select("doc_id").collect()} for docs in results]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [{1, 2, 3, 4, 5, -(2**63), 200}, {202, 203}, {206}, {207}, set()]
    assert [docs.filter("doc_id = 7").count() for docs in results[:4]] == [2, 2, 1, 1]


def test_cleaning_preserves_schema_and_recomputes_n_chars(results):
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    trimmed_row = results[3].filter("doc_id = 204").first()
    assert (
        trimmed_row.text == f"{generate_text(204, 80)} one two"
        and trimmed_row.n_chars == len(trimmed_row.text)
    )


def test_empty_corpus_succeeds_and_keeps_only_last_scratch_table(spark, tmp_path):
    def count_scratch_tables():
        return len(
            files.glob_paths(
                spark, files.join(get_checkpoint_dir(spark), "scratch-*", "table")
            )
        )

    write_tables(spark, tmp_path, [])
    initial_count = count_scratch_tables()
    layout = corpus_pipeline.run(spark, str(tmp_path))
    assert layout.collect() == [] and {"sequence_id", "offset"} < set(layout.columns)
    assert count_scratch_tables() == initial_count + 1


def test_failed_build_resumes_and_shards_decode_to_cleaned_texts(
    spark, byte_vocabulary, tmp_path
):
    def dedup_stage(*args):
        calls.append("cut")
        return corpus_pipeline.remove_repeated_passages(*args)

    def build(pack=corpus_pipeline.pack, name="packed"):
        stages = [("cut", dedup_stage), (name, pack)]
        return build_training_set(stages, str(tmp_path), workspace, byte_vocabulary)

    texts = [
        f"{generate_text(n, 30 * n)} one{n} {PASSAGE} two{n}" for n in range(1, 30)
    ]
    duplicate_rows = [(None, "twice")] * 2
    write_tables(
        spark, tmp_path, [*enumerate([*texts, None, "Größe 🙂"]), *duplicate_rows]
    )
    calls = []
    workspace = Workspace(spark, tmp_path / "output")
    with pytest.raises(ZeroDivisionError):
        build(pack=lambda *_: 1 / 0)
    shards = build()
    assert build() == shards and calls == ["cut"]
    with pytest.raises(ConfigurationError, match="other stages"):
        build(name="renamed")

    cleaned, layout, report = workspace.read(
        "cut/table", "packed/table", "report/stages"
    )
    sequences = {row.sequence_id: row.ids for row in shards.read(spark).collect()}
    decode = Tokenizer.from_str(byte_vocabulary).decode
    decoded = []
    ids = []
    for piece in layout.orderBy("doc_id", "start").collect():
        stored_ids = np.frombuffer(sequences[piece.sequence_id], shards.layout.id_type)
        ids.extend(stored_ids[piece.offset :][: piece.length].tolist())
        if len(ids) == piece.doc_tokens:
            decoded.append((piece.doc_id, decode(ids[:-1])))
            ids.clear()
    expected = [(row.doc_id, row.text or "") for row in cleaned.collect()]
    assert sorted_rows(decoded) == sorted_rows(expected) and len(expected) == 33
    assert not any(PASSAGE in text for _, text in decoded)
    input_stats, cleaned_stats, _ = sorted(report.collect())
    assert input_stats.text_bytes - cleaned_stats.text_bytes == len(texts) * len(
        f"{PASSAGE} "
    )


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "substring_dedup"])
def test_deduplication_shuffles_texts_once(
    spark, spark_setting, results, stage, capsys
):
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = dict(corpus_pipeline.STAGES)[stage](spark, results[1], "")
        deduped_df.collect()
    deduped_df.explain("formatted")
    plan = capsys.readouterr().out
    final_exchange_ids = set(
        re.findall(r"[ -]Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0])
    )
    row_exchange_ids = re.findall(r"\((\d+)\) Exchange\nInput .*\brow#", plan)
    assert len(final_exchange_ids.intersection(row_exchange_ids)) == 1

"""The junk text and the credential in these tests are synthetic."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_prose,
    make_vocabulary,
    with_conflicting_columns,
    words,
)
from tests.support import write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONSONANTS_BY_LANGUAGE = {"en": "bdg", "de": "klm", "fr": "npr", "es": "stv"}
LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]
LEAKED_SECRET = ' token = "7c1e94b0d25a6f38e4907bd1c6a253f8091e7db4".'
NUM_CLEAN_DOCS = 400


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    langs = LANGUAGES * (NUM_CLEAN_DOCS // len(LANGUAGES))
    texts = [
        make_prose(n, 120, make_vocabulary(CONSONANTS_BY_LANGUAGE[lang]))
        for n, lang in enumerate(langs)
    ]
    texts[9] += LEAKED_SECRET
    texts += [
        texts[0],
        texts[1] + " One more.",
        " | ".join(words(0, 99)),
        *EDGE_CASE_TEXTS,
    ]
    langs += [None] * len(texts)
    data = [(n, text, langs[n], None, len(text or "")) for n, text in enumerate(texts)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_parquet(corpus_dir / "documents.parquet", [*data, data[2]], DOCUMENTS_SCHEMA)
    labels = [(n, 1) for n in range(NUM_CLEAN_DOCS // 2)]
    write_parquet(
        corpus_dir / "labels.parquet",
        [*labels, (None, None)],
        "doc_id bigint, quality int",
    )
    return str(corpus_dir)


def iter_stage_outputs(spark, docs, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        yield (docs := spark.read.parquet(str(output_dir / name)))


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = with_conflicting_columns(docs, "kept", "class_id", "value", "rate", "length")
    *intermediate_dfs, packed_df = iter_stage_outputs(spark, docs, data_dir, tmp_path)
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    filtered, deduplicated, masked, mixed = (
        sorted(df.collect()) for df in intermediate_dfs
    )
    assert [row.doc_id for row in filtered] == sorted([2, *range(NUM_CLEAN_DOCS + 2)])
    assert [row.doc_id for row in deduplicated] == list(range(NUM_CLEAN_DOCS))

    (masked_row,) = set(masked) - set(deduplicated)
    assert masked_row.text.endswith(
        'token = "<SECRET>".'
    ) and masked_row.n_chars == len(masked_row.text)
    lang_counts = Counter(row.lang for row in mixed)
    assert set(mixed) < set(masked) and lang_counts["en"] / len(mixed) == pytest.approx(
        0.5, abs=0.08
    )

    pieces = sorted(packed_df.collect())
    assert [piece.doc_id for piece in pieces] == [row.doc_id for row in mixed]
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == pieces


def test_each_stage_handles_empty_input(spark, data_dir, tmp_path):
    empty_df = spark.read.parquet(
        write_parquet(tmp_path / "empty.parquet", [], DOCUMENTS_SCHEMA)
    )
    assert [
        df.count() for df in iter_stage_outputs(spark, empty_df, data_dir, tmp_path)
    ] == [0] * 5

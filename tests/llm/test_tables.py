"""The operations on small made-up tables with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quaylake.llm import exact_dedup, language, mixing, neighbours, simhash, warc
from quaylake.session import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, slice string"


@pytest.fixture(scope="module")
def docs(spark):
    """NULLs, empty and repeated texts, a wholly repeated row, a long text and
    columns named like the operations' own."""
    en, fr = "the ship was in the port and left with the tide", "le navire est dans le port avec la marée du soir"
    rows = [(i, f"{en} {i} {en}", "en", "a") for i in range(10)] + [(i, f"{fr} {i} {fr}", "fr", None) for i in range(10, 20)]
    rows += [(20, None, None, "a"), (21, "", "en", "b"), (22, "the\t ship", "en", "b"), (23, "the ship", "en", "b"),
             (23, "the ship", "en", "b"), (24, f"{en} " * 3_000, "en", "a"), (25, "1 2 3", None, "a")]
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows], SCHEMA)


def test_exact_duplicates(docs):
    got = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(hashlib.sha256(" ".join((r["text"] or "").split()).encode()).hexdigest()
                          if (r["text"] or "").strip() == (r["text"] or "") else r["doc_id"], []).append(r["doc_id"])
    assert len(got) == 27 and sum(r["kept"] for r in got) == len(groups)
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got if r["doc_id"] in (20, 21, 22, 23)} == {
        (20, 20, 2), (21, 20, 2), (22, 22, 3), (23, 22, 3)}


def test_outlying_id_does_not_fill_one_bucket(spark, monkeypatch):
    most = []
    screened = exact_dedup.screened
    monkeypatch.setattr(exact_dedup, "screened", lambda batch, filters: most.append(
        max(r["count"] for r in batch.groupBy("bucket").count().collect())) or screened(batch, filters))
    rows = spark.range(4_000).selectExpr("if(id = 0, 0, id + 1000000) doc_id", "concat('text ', id % 3900) text")
    got = exact_dedup.exact_duplicates(rows, bucket_texts=100)
    assert got.where("kept").count() == 3_900 and most[0] < 200


def test_near_duplicates_keep_one_of_each_group(docs):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == 27 and sum(r["kept"] for r in got) == len({r["component_id"] for r in got})
    assert {r["component_id"] for r in got if r["doc_id"] in (20, 21)} == {20}


def test_targets_stop_at_the_most_epochs(spark, docs):
    totals = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), (None, 1000, 1.0)],
                                   "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.water_filling(totals, 1400.0, 2.0, Workspace(spark, "t")).collect()}
    assert got == pytest.approx({"a": 200, "b": 800, None: 400})


def test_pages_are_read_back(spark):
    z = "z" * 200
    pages = spark.createDataFrame([(1, "http://a.b/x", z), (2, "http://a.b/x", z), (3, None, z), (4, "http://[bad", None)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archived(pages).collect()}
    assert got == {1: (200, "response", None), 2: (200, "revisit", 1), 3: (200, "revisit", 1), 4: (0, "response", None)}


def test_long_page_ids_stay_exact(spark):
    # Above 2**53 not every number is a double. The last row has no id.
    first = 2**62 + 1
    rows = [(first + i, f"http://a.b/{i % 2}", "same text " * 20 if i % 3 else f"{i} " * 60) for i in range(9)] + [(None, "x", "y")]
    got = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()
    assert {r["page_id"]: r["refers_to"] for r in got} == {first + i: first + 1 if i % 3 and i > 1 else None for i in range(9)}


def test_captures_of_one_url_are_found_in_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 100)
    captures = spark.range(2_000).selectExpr("'com,a)/' key", "id page_id", "'x' archive", "id start", "1L length")
    blocks, directory = warc.build_index(captures, Workspace(spark, "index"))
    firsts = [d[:2] for d in directory]
    assert len(directory) >= 20 and all(len(warc.blocks_of(("com,a)/", i), directory, firsts)) <= 2 for i in range(2_000))
    asked = spark.range(0, 2_000, 7).selectExpr("id page_id", "'http://a.com' url")
    assert warc.look_up(asked, blocks, directory).count() == asked.count()


def test_payloads_under_one_page_id_are_all_archived(spark):
    a, b, c = "a" * 200, "b" * 300, "c" * 400
    rows = [(3, a), (3, c), (5, a), (5, b), (7, b), (7, c)]
    pages = spark.createDataFrame([(i, "http://a.b/x", html) for i, html in rows], "page_id long, url string, html string")
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in warc.archived(pages).collect()]
    refers = [None, None, 3, None, 5, 3]
    assert sorted(got, key=lambda r: r[:2]) == [
        (i, len(html), hashlib.sha256(html.encode()).hexdigest(), ref) for (i, html), ref in zip(rows, refers)]


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0])]
    v = neighbours.usable(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v")
    got = neighbours.nearest(v, v.where("vec_id = 0"), 2).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1, 0.5), (2, 2, 0.5)]


@pytest.mark.parametrize("length", [1e4, 1e20])
def test_one_very_long_vector_hides_no_neighbours(spark, length):
    x = np.random.default_rng(6).normal(size=(2_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= length
    v = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, vector array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(v, v.where("vec_id % 20 = 0"), 20).collect()}
    products = x[::20] @ x.T
    products[np.arange(100), np.arange(0, 2_000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-products, axis=1)[:, :20]) for i in row}
    assert len(got & want) >= 0.95 * len(want)


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {i for r in got for i in r["doc_ids"]}
    assert ids and not ids & {20, 21, 25}  # no letter, no language


def test_columns_of_any_name_pass_the_stages_unchanged(spark, docs):
    names = ["line", "score", "lang_pred", "copy", "times", "own", "row", "lot", "target", "start", "before"]
    given = docs.drop("row").select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, given, "")
        assert left.columns == given.columns and left.subtract(given).isEmpty() and not left.isEmpty()
        assert stage(spark, given.limit(0), "").isEmpty()


def test_languages_of_odd_rows(docs):
    got = {r["doc_id"]: r["lang_pred"] for r in language.labelled(docs, language.learn(docs)).collect()}
    assert all(got[i] == ("en" if i < 10 else "fr") for i in range(20))
    assert got[20] == got[21] == got[25] == "und"


def test_a_rare_language_of_a_large_table_is_learned(spark):
    en, fr = "the ship was in the port and left with the tide", "le navire est dans le port avec la marée du soir"
    fi = "laiva lähti satamasta aamulla ja palasi vasta yöllä"
    rows = [(i, f"{en} {i}" if i % 2 else f"{fr} {i}", "en" if i % 2 else "fr") for i in range(20_000)]
    table = spark.createDataFrame([*rows, (20_000, fi, "fi")], "doc_id long, text string, lang string")
    model = language.learn(table)
    assert model.languages == ["en", "fi", "fr"]
    got = language.labelled(table.where("doc_id >= 19998"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in got) and len(got) == 3


def test_text_without_spaces_is_read_to_its_end(spark):
    ja, zh = "船は朝に港を出て夕方の潮とともに戻りました。", "这艘船早上离开港口晚上随着潮水回来了。"
    rows = [(i, f"{ja * (3 + i % 5)}", "ja") for i in range(20)] + [(i, f"{zh * (3 + i % 5)}", "zh") for i in range(20, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    opens_foreign = spark.createDataFrame([(0, zh * 3 + ja * 40, "ja"), (1, ja * 3 + zh * 40, "zh")], table.schema)
    got = language.labelled(opens_foreign, language.learn(table)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in got)


def test_documents_between_many_languages_stay(spark):
    rows = [(i, "ship port tide", "abcdef"[i % 6]) for i in range(60)] + [(60, "1 2 3", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, table, "").collect()
    assert {r["doc_id"] for r in got} == set(range(60))

import os
import re

import numpy as np
import pyarrow as pa

from tests.llm.samples import documents, odd_documents
from wxlayers.llm import fertility, langid, pii, queries, toxicity, trees, urls
from wxlayers.llm.texts import SLICE_CHARS

PIECES = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_languages_held_out_from_learning_are_recognised(spark, data_root):
    tables = str(data_root / "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, tables).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    docs = odd_documents(spark)
    found = langid.identify(docs, langid.train(docs)).collect()
    assert len(found) == 10
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] in (1, 2, 3, 7))
    assert all(r["lang_pred"] == "en" for r in found if r["doc_id"] in (4, 6))
    signs = langid.identify(documents(spark, ["½ ²", "Ⅷ", "½ é"]), langid.train(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in signs] == [True, True, False]
    nothing = langid.train(documents(spark, []))
    assert {r["lang_pred"] for r in langid.identify(docs, nothing).collect()} == {"und"}


def test_toxic_documents_held_out_from_learning_are_found(spark, data_root):
    tables = str(data_root / "sf0.01")
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in queries.toxic_documents(spark, tables).collect() if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([truth[r["doc_id"]] == r["predicted"] for r in rows]) > 0.93


def test_toxicity_of_odd_texts(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 0), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == 10 and all(0 <= r["score"] <= 1 for r in found)
    found = toxicity.score_texts(docs, toxicity.train(docs, labels.where("false"))).collect()
    assert len(found) == 10


def expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, covered = {}, set()
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(p + k for p in places for k in range(3))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_brute_force(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.selectExpr("doc_id + 100 as doc_id", "text", "lang").unionAll(
        odd_documents(spark).where("doc_id in (1, 2, 3, 4, 6, 7)").select("doc_id", "text", "lang")
    )
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in fertility.fertility_filter(docs, PIECES).collect():
        counts = expected_counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in fertility.COUNTS) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_texts_that_fit_the_vocabulary_badly_are_rejected(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text", "lang")
    runes = " ".join(f"ᚠᚢ{chr(0x16A0 + i)}" for i in range(70))
    strange = spark.createDataFrame([(-1, runes, "en")], docs.schema)
    found = {r["doc_id"]: r for r in fertility.fertility_filter(docs.unionAll(strange), PIECES).collect()}
    assert not found[-1]["base_failed"] and not found[-1]["kept"]
    rest = [r["kept"] for r in found.values() if not r["base_failed"]]
    assert np.mean(rest) > 0.9


def test_texts_of_low_quality_that_pass_the_base_rules_are_rejected(spark, data_root):
    tables = str(data_root / "sf0.01")
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in queries.vocabulary_fit(spark, tables).collect() if not r["base_failed"]]
    kept = {q: [r["kept"] for r in rows if quality.get(r["doc_id"]) == q] for q in (0, 1)}
    assert np.mean(kept[0]) < 0.3 and np.mean(kept[1]) > 0.96


def test_a_character_outside_the_vocabulary_rejects_no_clean_text(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text", "lang")
    with_cup = docs.selectExpr("-doc_id - 1 as doc_id", "concat(text, ' \u2615') as text", "lang")
    found = {r["doc_id"]: r for r in fertility.fertility_filter(docs.unionAll(with_cup), PIECES).collect()}
    short = [i for i, r in found.items() if i >= 0 and r["kept"] and r["n_words"] < 150]
    assert len(short) > 50 and all(found[-i - 1]["byte_share"] > 0 for i in short)
    assert np.mean([found[-i - 1]["kept"] for i in short]) > 0.98


#: Personal data made up for the test.
PRIVATE = "Ann.B+x@mail.example.org, a@b a@b.c_d@e.f call +1 (743) 555-3824 or +49 30; 10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 "
PRIVATE += "4111 1111 1111 1111, 4111-1111-1111-1112; ü@x.yz +12345678901234567 é 4111111111111111"


def expected_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) < 256 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and pii.passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_fixed_patterns_match_plain_regular_expressions(spark, data_root):
    rng = np.random.default_rng(4)
    parts = ["a", "1", "23", "255", ".", "@", "+", "-", " ", "(", ")", "4111111111111111", "é", "x.y", "_", "1.1.1"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(20_000)] + [PRIVATE]
    texts += [r["text"] for r in spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).collect()]
    for text in texts:
        assert [s[:3] for s in pii.fixed_spans(text)] == expected_spans(text)


def test_personal_data_is_found_and_replaced(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    extra = odd_documents(spark).selectExpr("doc_id - 100 as doc_id", "text")
    local = "Reach us by phone (743) 555-3824 today"  # made up for the test
    docs = docs.unionAll(extra).unionAll(spark.createDataFrame([(-1, PRIVATE), (-2, local)], docs.schema))
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert "555" not in clean[-1] and "@mail" not in clean[-1] and clean[-1].count("[EMAIL]") == 3
    assert clean[-99] is None and clean[-98] == ""
    assert "555" not in clean[-2] and "[PHONE] today" in clean[-2]
    assert docs.count() == pii.find_personal_data(docs).count()
    assert pii.find_personal_data(documents(spark, [])).count() == 0


def test_secrets_are_found_by_their_names(spark):
    rng = np.random.default_rng(8)
    values = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(160)]  # made up for the test
    texts = [f'the weather is fine token = "{v}" and stays so' for v in values[:80]] + [f"commit {v} is in" for v in values[80:]]
    texts += [f"see https://a.org/{v}/x1" for v in values[:40]] + ["Her api_key: 'Zq81-xxPo_33kLm0aa' is old"]
    clean = [r["text"] for r in pii.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert clean[:80] == ['the weather is fine token = "[SECRET]" and stays so'] * 80
    assert clean[80:200] == texts[80:200] and clean[200] == "Her api_key: '[SECRET]' is old"


def test_numbers_are_learned_where_few_documents_hold_any(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    assert np.isfinite(pii.train(docs, texts=100)[1])


def test_urls_follow_the_longest_rule_and_the_trees(spark):
    rows = [
        (0, "https://WWW.Example.com/en/1?x=1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (1, "http://m.example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
        (2, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (3, "ftp://a.net/es/?q=/fr/", "a.net", "/es/", "net/es/", "block"),
        (4, "http://a.com", "a.com", "", None, None),
        (5, None, "", "", None, None),
        (6, "a.com/x", "", "", None, None),
        (7, "http://x?u=http://b.com/", "x", "", None, None),
        (7, "http://x\n.com/a\nb", "x\n.com", "/a\nb", "com/", "allow"),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    found = sorted(urls.judge_urls(pages).collect(), key=lambda r: (r["page_id"], r["host"] != "x"))
    for got, want in zip(found, rows, strict=True):
        assert (got["host"], got["path"], got["rule"]) == want[2:5]
        assert got["verdict"] == want[5] or want[5] is None and got["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.where("false")).count() == 0


def test_urls_without_a_rule_are_judged_by_their_looks(spark):
    rng = np.random.default_rng(6)
    rows, blocked = [], []
    for i in range(1200):
        bad = bool(rng.random() < 0.3)
        host = ("x.good" if not bad else "y.bad") if i < 900 else "z.other"
        path = "/".join(str(rng.integers(10**6)) for _ in range(5)) if bad else "news/today"
        rows.append((i, f"http://{host}/{path}?a={i % 3}"))
        blocked.append(bad)
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = urls.judge_urls(pages, rules=[("allow", "good/"), ("block", "bad/")]).where("rule is null").collect()
    assert len(found) == 300
    assert np.mean([(r["verdict"] == "block") == blocked[r["page_id"]] for r in found]) > 0.95


def test_trees_learn_a_rule_with_two_features():
    x = np.random.default_rng(1).random((3000, 4))
    y = (x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)
    fitted = trees.fit_trees(x[:2000], y[:2000])
    assert np.mean((fitted.probability(x[2000:]) > 0.5) == y[2000:]) > 0.95


def test_many_long_texts_are_redacted_a_slice_at_a_time():
    # The addresses are made up for the test.
    texts = [None, "", *["word " * 100_000 + f"ann{i}@mail.example" for i in range(12)]]
    parts = list(pii.redact_batches([pa.array(texts)], trees.fit_trees(np.zeros((0, 1)), np.zeros(0)), np.inf))
    assert max(len("".join(t or "" for t in p.to_pylist())) for p in parts) <= SLICE_CHARS
    assert [t for p in parts for t in p.to_pylist()] == [None, "", *["word " * 100_000 + "[EMAIL]"] * 12]

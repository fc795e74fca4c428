"""Small hand-built tables, with nulls, empty texts, repeated rows and extra
columns, compared with brute force or with results worked out by hand."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from biomonitor.llm import (byte_bpe, language_model, mixing, page_text, quality_rules, repeated_passages,
                            secret_scan, similar_texts, token_store, vector_search)

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(400)]
BASE = random.choices(VOCABULARY, k=150)


def near_copy(edits):
    words = list(BASE)
    for at in random.sample(range(len(words)), edits):
        words[at] = f"x{random.random()}"
    return " ".join(words)


TEXTS = ([None, "", " \n\t", "one", "One two", "one two", "Ünï cödé  \n x", " ".join(BASE), " ".join(BASE).upper()]
         + [near_copy(e) for e in (1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 8, 12) for _ in range(3)]
         + [" ".join(random.choices(VOCABULARY, k=60) + BASE[20:70]) for _ in range(12)]
         + ["again and again\n" * 300])


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the jobs use themselves.
    rows = [(i, text, ["a", "b", None][i % 3], i, "size") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, node long, words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_quality_measurements(docs, empty):
    rows = by_id(quality_rules.quality_ledger(docs))
    for i, text in enumerate(TEXTS):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))
        assert rows[i].word_chars == sum(map(len, words))
    assert rows[0].failures & 1 and rows[len(TEXTS) - 1].failures & 2
    assert quality_rules.quality_ledger(empty).count() == 0
    kept = quality_rules.passing(quality_rules.quality_ledger(docs), "v1").count()
    assert kept == sum(row.failures == 0 for row in rows.values())


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures long")
    rows = {row.rule: (row.failed, row.failed_only_here) for row in quality_rules.ablation(ledger, "base").collect()}
    assert rows == {"too_few_words": (2, 1), "repeated_passages": (3, 2)}


def jaccard_groups():
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    sets = [shingles(text) for text in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return sets, group


def test_similar_groups_equal_all_pairs(docs, empty):
    sets, group = jaccard_groups()
    rows = by_id(similar_texts.similar_groups(docs))
    assert [rows[i].component_id for i in range(len(TEXTS))] == group
    assert [rows[i].n_shingles for i in range(len(TEXTS))] == [len(s) for s in sets]
    assert similar_texts.similar_groups(empty).count() == 0


def test_similar_groups_keep_rows_without_an_id(spark):
    rows = spark.createDataFrame([(7, "one two"), (7, "one two"), (None, "One two"), (None, "three"), (None, None)],
                                 "doc_id long, text string")
    found = sorted(map(str, similar_texts.similar_groups(rows).select("doc_id", "component_id", "n_shingles").collect()))
    assert found == sorted(f"Row(doc_id={i}, component_id={c}, n_shingles={n})"
                           for i, c, n in [(7, 7, 1), (7, 7, 1), (None, 7, 1), (None, None, 1), (None, None, 0)])


def test_repeated_passages_equal_brute_force(docs, empty):
    rows = by_id(repeated_passages.without_repeats(docs))
    seen = set()
    for i, text in enumerate(TEXTS):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert rows[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i].n_removed == len(gone)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_mix_comes_near_targets_and_repeats_no_document_too_often(docs, empty):
    rows = list(by_id(mixing.mix(docs)).values())
    assert len(rows) == len(TEXTS) and all(0 <= row.taken <= 3 * row.size for row in rows)
    for target in {row.target for row in rows}:
        assert abs(sum(row.taken for row in rows if row.target == target) - target) <= mixing.BLOCK_WORDS
    assert sorted(mixing.mix(docs.repartition(5)).collect()) == sorted(rows)
    assert mixing.mix(empty).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000)], "source string, source_size long")
    rows = {row.source: row.target for row in mixing.source_targets(sources).collect()}
    # Shares 693.75, 277.5, 138.75; "a" stops at 30 and "b", then offered 720, at 300.
    assert rows == {"a": 30.0, "b": 300.0, None: 780.0}


def test_apportion_follows_highest_quotients(spark):
    cells = spark.createDataFrame([("a", 53, 7), ("b", 24, 7), ("c", 23, 7)], "cell string, votes long, seats long")
    rows = {row.cell: row.quota for row in mixing.apportion(cells, [], ["cell"], "votes", "seats").collect()}
    assert rows == {"a": 3, "b": 2, "c": 2}


def test_secrets(spark):
    # Made-up credentials and keys, for this test only.
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=48))
    texts = [None, "", f'pässword = "hunter22222" password: "hunter2222"', "secret: token: abcdefghij", f"see {key} here",
             "a " + "ordinaryunbrokenwording" * 2 + " b", "AKIA" + "Q" * 12 + " " + "0a" * 16]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(secret_scan.find_secrets(docs).withColumn("spans", secret_scan.listed("found")))
    assert [rows[i].spans for i in range(7)] == [
        "", "", "assign:25:46", "", f"random:4:{4 + len(key)}", "", "access:0:16,hex:17:49"]
    clean = by_id(secret_scan.redact(docs.selectExpr("*", "length(text) AS n_chars")))
    assert clean[4].text == "see [secret] here" and clean[4].n_chars == 17 and clean[5].text == texts[5]


def test_short_random_keys_are_found_among_ordinary_strings(spark):
    # Made-up keys and identifiers, for this test only.
    rng = random.Random(8)
    parts = ("customer order total address delivery window report archive monthly version language process "
             "Verarbeitung Gesellschaft Wirtschaft développement environnement").replace("é", "e").split()
    styles = ("_".join, "-".join, "/".join, "".join, lambda w: "".join(map(str.title, w)), lambda w: "_".join(w).upper(),
              lambda w: "".join(w).upper(), lambda w: f"{'-'.join(w)}-20240{rng.randint(101, 930)}",
              lambda w: str(rng.randint(10 ** 24, 10 ** 25)))
    ordinary = [rng.choice(styles)(rng.choices(parts, k=4)) for _ in range(6000)]
    alphabets = ("0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/")
    keys = [[f"{''.join(rng.choices(alphabet, k=32))}" for _ in range(20)] for alphabet in alphabets]
    texts = ordinary + sum(keys, [])
    rows = by_id(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)))
    found = [any(span.kind == 3 for span in rows[i].found) for i in range(len(texts))]
    assert not any(found[:6000])
    assert all(sum(found[6000 + k:6020 + k]) >= 19 for k in (0, 20, 40))


def test_byte_bpe_round_trip_in_chunks(docs, tokenizers):
    path = f"{tokenizers}/{byte_bpe.RANKS_FILE}"
    coder = byte_bpe.encoding(path)
    for chunk in (50, byte_bpe.CHUNK):
        rows = by_id(byte_bpe.encode(docs, path, chunk))
        for i, text in enumerate(TEXTS):
            assert np.frombuffer(rows[i].ids, "<u4").tolist() == coder.encode_ordinary(text or "")
            assert byte_bpe.decode(rows[i].ids, path) == (text or "").encode()


def test_token_store_gives_back_what_the_tokenizer_made(spark, docs, tokenizers, tmp_path):
    from tokenizers import Tokenizer
    path, folder = f"{tokenizers}/{token_store.TOKENIZER_FILE}", str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(path)
    token_store.write_store(docs, path, folder, shard_bytes=4000)
    rows, start = by_id(token_store.list_documents(spark, folder)), 0
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert sorted(by_id(token_store.get_documents(spark, folder, [3, 40, 99999]))) == [3, 40]


def test_token_store_keeps_rows_without_an_id_and_repeated_rows(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer
    path, folder = f"{tokenizers}/{token_store.TOKENIZER_FILE}", str(tmp_path / "store")
    rows = [(None, "No id."), (None, None), (7, "twice, TWICE"), (7, "twice, TWICE"),
            (8, "a\x01b \x01 c\x01, 12.5, don't. İstanbul, ...,")]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), path, folder)
    listed = token_store.list_documents(spark, folder).orderBy("start").collect()
    crc = lambda text: zlib.crc32(np.array(
        Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    assert Counter((row.doc_id, row.ids_crc32) for row in listed) == Counter((i, crc(text)) for i, text in rows)
    assert [row.doc_id for row in listed] == [None, None, 7, 7, 8]
    assert [row.doc_id for row in token_store.get_documents(spark, folder, [7, 9]).collect()] == [7]
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), path, f"{folder}-empty")
    assert token_store.list_documents(spark, f"{folder}-empty").count() == 0


def test_vector_search_equals_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)
    vectors[50:120] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    rows = vector_search.search(table, table.where("vec_id % 20 = 0"), 9, block=100).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        order = np.lexsort((np.arange(300), -scores))[:9]
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert found == [(k + 1, i, int(scores[i])) for k, i in enumerate(order)]


@pytest.mark.parametrize("scale", [1, 1 << 16])
def test_vector_search_scores_groups_of_vectors_at_once(scale):
    rng = np.random.default_rng(3)
    vectors = scale * (rng.integers(-9, 9, (9000, 5)) + 40 * rng.integers(0, 3, (9000, 1))).astype(float)
    vectors[2000:5000] = vectors[7]
    ids = rng.permutation(9000)
    query, found, score = vector_search.best(vectors[::30], ids[::30], vectors, ids, ids,
                                             vector_search.choose_pivots(vectors[:500]), 20)
    assert len(query) == 300 * 20
    for i in range(300):
        scores = vectors @ vectors[30 * i]
        scores[30 * i] = -np.inf
        order = np.lexsort((ids, -scores))[:20]
        assert found[query == i].tolist() == order.tolist()
        assert score[query == i].tolist() == scores[order].tolist()


def test_language_model(docs, empty):
    rows = by_id(language_model.score(docs))
    tokens = {i: (text or "").encode().lower().split() + [None] for i, text in enumerate(TEXTS)}
    counts = Counter(t for i in tokens if not language_model.held_out(i) for t in tokens[i])
    total = sum(counts.values())
    for i, found in tokens.items():
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(counts[t] > 0 for t in found)
        assert rows[i].score < 0
    assert language_model.score(empty).count() == 0


def test_language_model_learns_pairs_of_rare_words(spark):
    # Every first word is far too rare to be common, and always has the same follower.
    names = [f"{a}{b}" for a in range(60) for b in range(60)]
    texts = [" ".join(f"a{n} b{n}" for n in random.Random(i).sample(names, 600)) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(language_model.score(table))
    scored = sum(row.score for row in rows.values() if row.held_out)
    base = sum(row.base_score for row in rows.values() if row.held_out)
    assert scored > 0.75 * base


def test_common_pairs_score_as_joined_ones(docs, monkeypatch):
    rows = by_id(language_model.score(docs))
    monkeypatch.setattr(language_model, "COMMON_PAIR", 2.0)       # no pair is that common
    joined = by_id(language_model.score(docs))
    assert {i: row.score for i, row in joined.items()} == pytest.approx({i: row.score for i, row in rows.items()})


def test_training_keeps_no_shuffle_files(spark, docs, monkeypatch):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in found.mkString("\n").split("\n") if "/shuffle_" in name}

    earlier, left = files(), []
    monkeypatch.setattr(language_model, "pair_scores", lambda pairs, real=language_model.pair_scores: (
        real(pairs), left.append(files() - earlier))[0])
    language_model.score(docs)
    assert left == [set()]
    assert spark.conf.get(*language_model.TIDY) == "false"


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav>menu</nav><article><h1>Head {0}</h1><p>Same words"
            "<p>A&amp;B <b>b</b>old\n {0}<br>x<div class='comments'>nice</div></article><footer>f</footer>")
    rows = [(i, "http://h.example/" + str(i), page.format(i)) for i in range(12)]
    rows += [(50, None, None), (51, "no address", ""), (52, "http://one.example/", page.format("z"))]
    found = by_id(page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert found[3].text == "Head 3\nSame words\nA&B bold 3 x"
    assert found[52].text == "Head z\nSame words\nA&B bold z x"
    assert found[50].text == found[51].text == ""


def test_pipeline_ends_in_token_ids(spark, docs, tokenizers):
    rows = by_id(corpus_pipeline.encode(spark, docs, ""))
    path = f"{tokenizers}/{byte_bpe.RANKS_FILE}"
    assert all(byte_bpe.decode(rows[i].ids, path) == (text or "").encode() for i, text in enumerate(TEXTS))


def test_pipeline_gives_tokens_once_per_group_of_rows(spark, tokenizers, tmp_path):
    texts = [" ".join(random.Random(i).sample(VOCABULARY, 60)) for i in range(4)]
    texts[0] += " password=hunter2222"      # made up for this test
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (4, texts[3])]
    (spark.createDataFrame([(i, text, "a", len(text)) for i, text in rows],
                           "doc_id long, text string, source string, n_chars int")
     .write.parquet(str(tmp_path / "documents.parquet")))
    path = f"{tokenizers}/{byte_bpe.RANKS_FILE}"
    found = [(row.doc_id, byte_bpe.decode(row.ids, path).decode())
             for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    clean = texts[0].replace("password=hunter2222", "[secret]")
    assert sorted(found, key=str) == sorted([(1, clean), (None, texts[1]), (None, texts[2]), (4, texts[3])], key=str)


def test_articles_in_wrappers_are_found():
    text = lambda html: "\n".join(line for _, line in page_text.extract(html)[1])
    article = "<header class='entry-header'><h1>Head</h1></header><p>Body"
    for page in ("<form><article>{}</article></form>", "<div class='has-sidebar'><article>{}</article></div>",
                 "<article class='post category-social'>{}</article>", "<div class='widget'><main>{}</main></div>"):
        assert text("<body><nav>menu</nav>" + page.format(article)) == "Head\nBody"
    assert text("<body><form><nav>menu</nav><div class='sidebar'>x</div><p>All of the page</p></form>") == "All of the page"


def test_template_is_counted_over_different_pages(spark):
    words = lambda seed, n: " ".join(random.Random(seed).sample(VOCABULARY, n))
    # The notice is missing on every fourth page; the other host has edited copies of one text.
    rows = [(i, "http://a.example/", f"<body>{'<p>A notice</p>' if i % 4 else ''}<div><p>{words(i, 60)}</div>") for i in range(12)]
    rows += [(i, "http://b.example/", f"<body><p>{words(99, 200)}<p>{words(98, 100)}<p>edit {i}") for i in range(20, 30)]
    found = by_id(page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(found[i].text == words(i, 60) for i in range(12))
    assert all(found[i].text == f"{words(99, 200)}\n{words(98, 100)}\nedit {i}" for i in range(20, 30))

"""Text operators against plain versions of what they compute, on small rows."""

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentlake.llm import html_text, id_shards, line_templates, mixing, packing, perfect_hash, quality, recount, simhash
from talentlake.llm.components import connected_components
from talentlake.llm.token_ids import WordCachedTokenizer, load_tokenizer

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD_TEXTS = [None, "", " ", "  a  b \n c", "a\n b", "a ", "\n", "it's I'LL don't", "x<|endoftext|>y <|endoftext|>", "Ünï çóde ́x ΣΑΣ ς",
             "a\t b", "123 4567 8a9", "𝔘 🙂🙂 x", "a\x1cb c  d", "word " * 30_000, "z" * 5_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for the test, some rows repeated, one without id, with columns named like the results'."""
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, 1, 2.0) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[7], rows[7], (None, "no id here", "s1", 1, 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int, score double").repartition(3)


def encoded(path, text):
    return load_tokenizer(path)._tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_cached_ids_equal_those_of_the_whole_text(path):
    for text in ODD_TEXTS:
        assert load_tokenizer(path).encode(text or "").tolist() == encoded(path, text)


def test_packing_places_every_id_once(odd_docs):
    pieces = packing.pack(odd_docs, BYTE, sequence_length=64).toPandas()
    found = {}
    for (doc_id, _), own in pieces.fillna({"doc_id": -1}).groupby(["doc_id", "doc_tokens"]):
        texts = own.sort_values("start")
        found[doc_id] = (texts, np.concatenate([np.frombuffer(x, "<u4") for x in texts["ids"]]).tolist())
    for i, text in enumerate(ODD_TEXTS):
        repeats = 3 if i == 7 else 1
        assert sorted(found[i][1]) == sorted((encoded(BYTE, text) + [1]) * repeats)
    filled = pieces.sort_values(["sequence_id", "offset"])
    assert (filled["sequence_id"] * 64 + filled["offset"]).tolist() == (filled["length"].cumsum() - filled["length"]).tolist()
    assert filled.groupby("sequence_id")["length"].sum().iloc[:-1].eq(64).all()


def test_sequences_hold_the_pieces_in_order(odd_docs):
    pieces = packing.pack(odd_docs, BYTE, sequence_length=64)
    got = {r["sequence_id"]: r for r in packing.sequences(pieces, 64).collect()}
    want = pieces.toPandas().sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert len(got) == len(want)
    assert sum(r["length"] for r in got.values()) == sum(len(encoded(BYTE, r["text"])) + 1 for r in odd_docs.collect())
    assert all(len(r["ids"]) == 4 * r["length"] and sum(r["lengths"]) == r["length"] for r in got.values())


def test_packing_sequences_in_one_worker_gives_the_same_rows(odd_docs):
    once = packing.pack_sequences(odd_docs, BYTE, 64)
    twice = packing.sequences(packing.pack(odd_docs, BYTE, 64), 64)
    assert once.columns == twice.columns
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.sequences(packing.pack(docs, BYTE)).count() == 0
    assert packing.pack_sequences(docs, BYTE).count() == 0


def test_perfect_hash_fills_all_slots():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    assert sorted(perfect_hash.slots(perfect_hash.build(keys), keys)) == list(range(len(keys)))


def test_shards_give_back_all_ids_and_find_them_by_key(spark, odd_docs, tmp_path):
    shards = id_shards.write_shards(odd_docs, str(tmp_path / "ids"), WORD)
    rows = id_shards.look_up(shards, odd_docs).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == len(ODD_TEXTS) + 3
    assert [r["start"] for r in rows] == [0, *itertools.accumulate(r["n_tokens"] for r in rows)][:-1]
    for r in rows:
        text = "no id here" if r["doc_id"] is None else ODD_TEXTS[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoded(WORD, text) + [1]
    keys = spark.createDataFrame([(3,), (11,), (999,), (-5,), (None,)], "doc_id long")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in id_shards.look_up(shards, keys).collect()}
    assert found == {i: encoded(WORD, ODD_TEXTS[i]) + [1] for i in (3, 11)} | {None: encoded(WORD, "no id here") + [1]}


def test_all_documents_of_a_repeated_id_are_found(spark, tmp_path):
    rows = [(i // 3, f"text {i}") for i in range(60)] + [(None, "a"), (None, "b c")]
    shards = id_shards.write_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), str(tmp_path / "ids"), WORD)
    keys = spark.createDataFrame([(4,), (4,), (7,), (None,), (50,)], "doc_id long")
    found = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in id_shards.look_up(shards, keys).collect())
    assert found == sorted((i or 0, encoded(WORD, text) + [1]) for i, text in rows if i in (4, 7, None))


def test_look_ups_follow_the_stored_hash(tmp_path):
    path = str(tmp_path / "shard.bin")
    keys, lengths = [None, 5, 5, 9, 12], [1, 2, 1, 3, 1]
    with pa.OSFile(path, "wb") as out:
        out.write(np.arange(8, dtype="<u2").tobytes())
        id_shards._write_index(out, keys, lengths, "<u2")
    shard = id_shards.Shard(path)
    assert shard.rows_of(np.array([5, 6, 12])).tolist() == [1, 2, 4]
    shard._fingerprints = shard._fingerprints + np.uint32(1)  # without its fingerprint no key is accepted
    assert shard.rows_of(np.array([5, 6, 12])).tolist() == []


def test_shards_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert id_shards.look_up(id_shards.write_shards(docs, str(tmp_path / "ids"), WORD), docs).count() == 0


def test_edited_trees_count_like_the_whole_text():
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", " the", "'s", "x1", "é", ".", " a b c", ""]
    for path in (BYTE, WORD):
        for _ in range(150):
            text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
            tree = recount.TokenTree(text, load_tokenizer(path))
            assert tree.tokens == len(encoded(path, text))
            for _ in range(5):
                start, new = rng.randint(0, len(text) + 2), "".join(rng.choices(parts, k=3))
                end = start + rng.randint(0, 8)
                text = text[:start] + new + text[min(len(text), end):]
                tree.replace(start, end, new)
                assert (tree.text, tree.tokens) == (text, len(encoded(path, text)))
                assert tree.sums[0, 1] == len(text)


def test_known_words_are_not_searched_for_special_strings(monkeypatch):
    tokenizer, searched = WordCachedTokenizer(BYTE), []
    search = tokenizer._needs_whole
    monkeypatch.setattr(tokenizer, "_needs_whole", lambda text: searched.append(text) or search(text))
    for text in ("some known words " * 300 + "end", " some  known words" * 300):
        searched.clear()
        assert recount.TokenTree(text, tokenizer).tokens == len(encoded(BYTE, text))
        assert len(searched) < 10


def test_edits_encode_only_what_they_touch(spark, odd_docs):
    edits = F.array(F.struct(F.lit(2).alias("start"), F.lit(4).alias("end"), F.lit("new").alias("replacement")), F.lit(None))
    edited = recount.apply_edits(recount.build_trees(odd_docs, BYTE).withColumn("edits", edits), BYTE).collect()
    assert len(edited) == odd_docs.count()
    for r in edited:
        assert r["n_tokens"] == len(encoded(BYTE, r["text"]))
    assert next(r for r in edited if r["doc_id"] == 14)["encoded_chars"] < 50


def test_building_and_editing_in_one_worker_gives_the_same_rows(spark, odd_docs):
    docs = odd_docs.withColumn("edits", F.array(F.struct(F.lit(2).alias("start"), F.lit(4).alias("end"), F.lit("new").alias("replacement"))))
    once = recount.build_and_edit(docs, BYTE)
    assert once._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    trees = recount.build_trees(docs, BYTE).withColumn("tokens_before", F.col("n_tokens"))
    twice = recount.apply_edits(trees, BYTE).select(once.columns)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for text in [*ODD_TEXTS[1:14], "ONE two", "Ä B c d e f g a b"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 3 for r in links.collect())
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {n: got.get(n, n) for n in signed} == plain_components(signed, pairs)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_one_document_of_each_group_stays(spark, odd_docs):
    groups = simhash.near_duplicate_groups(odd_docs)
    assert groups.count() == odd_docs.count()
    empty = {r["component_id"] for r in groups.collect() if r["doc_id"] in (0, 1, 2, 6)}
    assert empty == {0}
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 7, None} <= set(ids) and not {1, 2, 6} & set(ids)


def test_recurring_lines_stay_in_their_first_document_only(spark):
    notice = "This page was last changed on {} by the editors of the site"
    own = "document {0} has a line{0} of its{0} own words{0} here{0}"
    rows = [(i, "\n".join([own.format(f"a{i * 'x'}"), notice.format(2000 + i), own.format(f"b{i * 'y'}")]), "t") for i in range(1, 7)]
    copied = "first line of a copied text\nsecond line of the copied text\nthird line of the copied text"
    rows += [(20, copied, "t"), (21, copied, "t"), (22, None, "t"), (23, "", "t"), (None, rows[0][1], "t"), (24, "In.\nIn.", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_dropped string")
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(got) == len(rows)
    for i in range(1, 7):
        lines = rows[i - 1][1].split("\n")
        assert got[i]["text"] == "\n".join(lines if i == 1 else [lines[0], lines[2]])
        assert got[i]["lines_dropped"] == (i > 1)
    for i, text, _ in rows[6:]:
        assert got[i]["text"] == text and got[i]["lines_dropped"] == 0


def made_up_words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def texts_without_recurring_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_recurring_blocks_of_lines_are_removed(spark):
    block = "\n".join(["You may copy this text freely", "Short.", "as long as this notice stays in", "and the name of the author too"])
    own = [(made_up_words(f"{i} above", 20), made_up_words(f"{i} below", 20)) for i in range(6)]
    got = texts_without_recurring_lines(spark, [f"{above}\n{block}\n{below}" for above, below in own])
    assert got == [f"{own[0][0]}\n{block}\n{own[0][1]}"] + [f"{above}\nShort.\n{below}" for above, below in own[1:]]


def test_a_long_notice_is_removed_from_short_texts(spark):
    notice, own = made_up_words("notice", 400), [made_up_words(i, 5) for i in range(40)]
    assert texts_without_recurring_lines(spark, [f"{line}\n{notice}" for line in own])[1:] == own[1:]


def test_copies_do_not_protect_a_recurring_line(spark):
    notice, copied = made_up_words("notice", 9), made_up_words("copied", 40).replace(" ", "\n", 1)
    own = [made_up_words(i, 30) for i in range(8)]
    got = texts_without_recurring_lines(spark, [f"{line}\n{notice}\nEnd." for line in own] + [f"{copied}\n{notice}\nEnd."] * 30)
    assert got[1:] == [f"{line}\nEnd." for line in own[1:]] + [f"{copied}\nEnd."] * 30


def test_lines_that_only_look_alike_stay(spark):
    numbers = [" ".join(str(seed * 100 + i * 7 + j) for j in range(6)) for seed in (1, 2) for i in range(3)]
    texts = [f"{made_up_words('a', 30)}\nthe new medicine was found to be effective\n" + "\n".join(numbers[:3]),
             f"{made_up_words('b', 30)}\nthe new medicine was found to be useless\n" + "\n".join(numbers[3:])]
    assert texts_without_recurring_lines(spark, texts) == texts


def test_texts_that_share_an_id_are_judged_apart(spark):
    first, second = made_up_words("first", 60), made_up_words("second", 60)
    docs = spark.createDataFrame([(3, first), (7, first), (7, second), (7, second), (9, second), (8, None)], "doc_id long, text string")
    kept = sorted((r.doc_id, r.text or "") for r in simhash.keep_one_of_each_group(docs).collect())
    assert kept == [(3, first), (7, second), (8, "")]


def plain_targets(sizes, weights, most):
    """Targets by repeated sharing of the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, total = {}, set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        new = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not new:
            return target
        full |= new


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", "c", "d", None] + ["e"] * 20), 5) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, "one two", "a", 5), (-1, None, "f", 5)], "doc_id long, text string, source string, size int")
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows) + 2 and got["copies"].between(0, 3).all()
    got["doc_id"] = got["doc_id"].fillna(-9)
    got["source"] = got["source"].where(got["source"].notna(), None)
    sizes = {}
    for r in got.itertuples():
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes, (5, 2, 1), 3)
    for r in got.itertuples():
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for source, target in want.items():
        own = got[got["source"].isna()] if source is None else got[got["source"] == source]
        assert abs((own["copies"] * own["size"]).sum() - target) <= 60
    again = mixing.mix(docs.repartition(7)).toPandas().fillna({"doc_id": -9})
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mixed_documents(docs).count() == got["copies"].sum()


def test_the_odds_of_a_document_grow_with_its_words(spark):
    docs = spark.createDataFrame([(i, "w " * (10 if i % 2 else 40), "ab"[i % 4 // 2]) for i in range(8000)], "doc_id long, text string, source string")
    got = mixing.mix(docs).toPandas()
    for _, own in got.groupby("source"):
        extra = own["copies"] - own["copies"].min()
        odds = [share / (1 - share) for share in (extra[own["size"] == size].mean() for size in (10, 40))]
        assert 3 < odds[1] / odds[0] < 5.3


def test_mixing_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_quality_scores_hold_on_unseen_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.col("doc_id") % 5 == 0
    model = quality.fit(docs, labels.where(~unseen))
    rows = quality.score(docs.where(unseen), model, keep_text=False).join(labels, "doc_id").select("score", "quality").toPandas()
    assert ((rows["score"] >= 0.3) == (rows["quality"] == 1)).mean() > 0.95


def test_quality_of_odd_texts(spark, odd_docs):
    model = quality.train(np.random.default_rng(0).random((50, len(quality.FEATURES))), np.arange(50) % 2.0)
    kept = quality.keep_good_documents(odd_docs, model, 0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert quality.score(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    none = quality.fit(odd_docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert none.score(np.zeros((1, len(quality.FEATURES)))) == [0.5]


def test_interactions_are_learned():
    values = np.random.default_rng(4).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.train(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this page and on all others.</div>
<div id=sidebar><p>A long text beside the article, long enough to be taken for main text if it were not in a side bar.</p></div>
%s<div class="comments"><p>A reader's long comment on the article, long enough to be taken for main text, if it were not one.</p></div>
<footer>&copy; Site</footer><script>var t = "</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    body = ("<h2>Title</h2><p>First&nbsp;paragraph &amp; its\n  <b>text</b>, which is long enough<br>for a surge of characters in the window."
            "<div class=ad>Buy now!</div><p>Short.</p>")
    want = "Title\nFirst paragraph & its text, which is long enough for a surge of characters in the window.\nShort."
    assert html_text.main_text(PAGE % f"<article>{body}</article>") == want
    assert html_text.main_text(PAGE % f"<div class='content'>{body}</div>") == want
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>one<p>two"), (4, "u", "<nav>menu"), (5, "u", "<" * 5000), (5, "u", "a < b")]
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert got[:4] == [(1, "", 0), (2, "", 0), (3, "one\ntwo", 7), (4, "menu", 4)] and got[5] == (5, "a < b", 5)


@pytest.mark.parametrize("around", ["<div id='content' class='no-sidebar'>%s</div>", "<div class='layout has-sidebar'>%s</div>",
                                    "<article class='post comments-open'>%s</article>", "<form action='/'>%s</form>",
                                    "<div class='widget'><article>%s</article></div>"])
def test_elements_around_the_main_text_are_kept(around):
    text = "The main text of the page, which is long enough for a surge of characters in the window. " * 4
    page = f"<body><nav>Menu</nav>{around % f'<p>{text}</p>'}<div class='site-footer'>Imprint</div></body>"
    assert html_text.main_text(page) == text.strip()


def test_short_parts_of_the_main_text_are_kept():
    long = "A paragraph that is long enough for a surge of characters in the window of three lines."
    page = f"<main><h1>Headline</h1><article><p>{long}</p></article><p>Closing line.</p></main><article>Brief.</article><p>{long}</p>"
    assert html_text.main_text(page) == f"Headline\n{long}\nClosing line.\nBrief."


def test_comments_of_readers_are_left_out():
    # Made-up comments, longer together than the article.
    comment = "<li class='comment even depth-1'><article class='comment-body'><p>%s</p></article></li>" % ("I agree with every word of it. " * 9)
    page = f"<article class='post'><h1>News</h1><p>Something happened.</p></article><section id='comments'><h2>Replies</h2><ol>{comment * 3}</ol></section>"
    assert html_text.main_text(f"<body>{page}</body>") == "News\nSomething happened."
    assert html_text.main_text(f"<body><main>{page}</main></body>") == "News\nSomething happened."


@pytest.mark.parametrize("broken", ["<a ", "<!", "<a \"", "<a '\"", "</p "])
def test_broken_tags_take_linear_time(broken):
    begin = time.process_time()
    html_text.main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - begin < 5


def test_windows_decide_on_pages_with_an_article(monkeypatch):
    page = "<p>Before.</p><article><p>One.</p><p>Two.</p></article><p>After.</p>"
    assert html_text.main_text(page) == "One.\nTwo."
    monkeypatch.setattr(html_text, "SURGE_CHARS", 0)  # no window can surge
    assert html_text.main_text(page) == ""


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_ids_are_those_of_the_plain_tokenizer(path):
    plain, letters = Tokenizer.from_file(path), random.Random(5)
    parts = ["a", "Z", "é", "İ", "ß", "Σ", "ж", "क़", "한", "7", " ", " ", "  ", "\n", ".", ",", "!", "'s", "\u0307", "<|endoftext|>", "<|", "🙂"]
    for _ in range(20_000):
        text = "".join(letters.choices(parts, k=letters.randint(0, 9)))
        assert load_tokenizer(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_mixing_keeps_columns_named_like_its_own(spark):
    names = ["limit", "chance", "whole", "_source", "_copy"]
    docs = spark.createDataFrame([(i, "a b c", "s", *range(5)) for i in range(9)], ["doc_id", "text", "source", *names])
    assert {tuple(r)[3:] for r in mixing.mixed_documents(docs).collect()} == {tuple(range(5))}


def test_checksums_are_unsigned(spark):
    pieces = packing.with_checksum(spark.createDataFrame([(bytes([1, 0, 0, 0]),)], "ids binary"))
    assert pieces.first()["ids_crc32"] == zlib.crc32(bytes([1, 0, 0, 0]))

"""Each operator against a plain version of the same rule, on small rows with NULLs, ties, repeats and clashing names."""

from __future__ import annotations

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riverbed.llm.chats import rendered_chats, stray_turns
from riverbed.llm.columns import tokenizer_file
from riverbed.llm.exact_copies import exact_copies, golomb_decode, golomb_encode, without_copies
from riverbed.llm.language_id import identify_languages, learn_languages
from riverbed.llm.merges import WordCache, _merge_long, _merge_rows
from riverbed.llm.near_copies import near_copies, prefix_keys, without_near_copies
from riverbed.llm.neighbours import nearest_neighbours
from riverbed.llm.packing import pack
from riverbed.llm.page_text import PLAIN_WEIGHTS, blocks_of, costs, extract_text, features, learn_weights, main_text, minimum_cut
from riverbed.llm.quality import score_quality, train
from riverbed.llm.sentencepieces import PieceCoder, encode_pieces
from riverbed.llm.url_filter import judge_urls
from riverbed.llm.wordpieces import WordPieceCoder

# Texts invented for these tests; some are deliberately odd.
ODD = [None, "", " ", "a", "The  cat\n\nsat", " lead", "tail ", "é é ß 😀 日本", "x" * 700, "\n", "A\tb\rc", "▁ ▁x", "THE cat SAT", "don't 12²", "İ Σας"]


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    return open(tokenizer_file("piece_bpe_32k.model"), "rb").read()


def test_pieces_equal_the_library(spark, piece_model):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice([" ", "\n", "the", "é", "▁", ".", "in", "\t"]) for _ in range(rng.randint(1, 20))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    # The column called ids is the caller's and is replaced.
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, ids string")
    for n, _, ids, decoded in encode_pieces(df, "text", piece_model).select("n", "text", "ids", "decoded").collect():
        expected = library.encode(texts[n] or "")
        assert ids == expected and decoded == library.decode(expected), texts[n]


def test_long_words_merge_like_short_ones(piece_model):
    table = PieceCoder(piece_model).table
    coder = PieceCoder(piece_model)
    symbols = coder.symbol[[ord(c) for c in "▁thethereinthanother"]]
    assert _merge_long(table, symbols).tolist() == _merge_rows(table, symbols[None].copy())[2].tolist()


def test_packing_holds_every_id_once(spark):
    definition = open(tokenizer_file("word_bpe_49k.json")).read()
    library, rng = Tokenizer.from_str(definition), random.Random(5)
    texts = ODD + ["<|endoftext|> marker"] + [words(rng, rng.randint(1, 200)) for _ in range(40)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = pack(df, "doc_id", "text", definition, window=64, shard_ids=2000).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<i4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2] and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        total = int(sequence.length.sum())
        assert total == 64 or total & (total - 1) == 0
    assert pack(df.limit(0), "doc_id", "text", definition).count() == 0


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 3000))
    for some in (values, values[:1], np.array([0]), np.arange(50)):
        assert (golomb_decode(len(some), *golomb_encode(some)) == some).all()


def test_exact_copies(spark):
    texts = ["One", "one", "ONE", "É", "é", None, "", "two", "two"]
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(8, "two", "c"), (None, "One", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(df, "doc_id", "text").collect()), key=str)
    expected = [(0, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (3, 3, 1, True), (4, 4, 1, True),
                (5, 6, 2, False), (6, 6, 2, True), (7, 8, 3, False), (8, 8, 3, True), (8, 8, 3, False)]
    assert got == sorted(expected, key=str)
    digests = {r.doc_id: r.text_sha256 for r in exact_copies(df, "doc_id", "text").collect()}
    assert digests[3] == hashlib.sha256("É".encode()).hexdigest()
    kept = without_copies(df, "doc_id", "text")
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 8]
    assert exact_copies(df.limit(0), "doc_id", "text").count() == 0


def test_large_and_small_groups_of_copies(spark, monkeypatch):
    monkeypatch.setattr("riverbed.llm.exact_copies.LARGE_GROUPS", 10)  # so that groups from a tenth of the rows on are large
    rng = random.Random(6)
    texts = [rng.choice(["Hot", "hot", "HOT", *"abcdefghijklmnopqrstuvwxyz", *"ABCDEFG", f"own {k}"]) for k in range(400)]
    texts += ["hot"] * 200
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(texts):
        groups.setdefault(text.lower(), []).append(k)
    got = exact_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()
    expected = {(k, own[-1], len(own), k == own[-1]) for own in groups.values() for k in own}
    assert len(got) == len(texts) and {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == expected


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_copies_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts: list[str | None] = [None, "", "one two", "ONE two", "a b c d", "  "]
    passage = words(rng, 30)
    for length in (25, 60, 130, 260):  # groups of edited copies, and texts that share only a passage
        base = words(rng, length).split()
        for _ in range(14):
            own = list(base)
            for _ in range(rng.randint(0, 1 + length // 40)):
                own[rng.randrange(length)] = words(rng, 1)
            texts.append(" ".join(own))
        texts += [f"{words(rng, length)} {passage}" for _ in range(6)]
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i: i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df, "doc_id", "text", size, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    if (size, percent) == (5, 80):
        assert sorted(r.doc_id for r in without_near_copies(df, "doc_id", "text").collect()) == sorted(set(group))


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(21)
    base, other, third = (words(rng, 60) for _ in range(3))
    edited = f"{base} more"  # near copies, made for this test
    rows = [(1, base, "a"), (2, edited, "b"), (2, other, "c"), (2, None, "d"), (2, "", "e"), (None, third, "f"), (None, f"{base} so", "g"), (5, third, "h"),
            (7, "one two", "i"), (7, "one two", "i"), (7, "three", "j")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = without_near_copies(df, "doc_id", "text")
    assert kept.columns == df.columns
    # Of the copies of the base only row a stays, of the third text row h, whose key is no NULL; one of the equal rows i.
    assert sorted(r.node for r in kept.collect()) == ["a", "c", "d", "e", "h", "i", "j"]
    assert without_near_copies(df.limit(0), "doc_id", "text").count() == 0


def test_linked_sets_share_a_key_whatever_is_frequent():
    rng = np.random.default_rng(6)
    for percent in (50, 80, 85, 95):
        for size in (1, 2, 3, 5, 8, 20, 75, 300, 1500):
            for _ in range(12):
                one = np.unique(rng.integers(0, 1 << 60, size).astype(np.uint64))
                two = one[rng.permutation(len(one))[: max(1, int(np.ceil(len(one) * rng.uniform(percent / 100, 1))))]]
                two = np.unique(np.append(two, rng.integers(0, 1 << 60, rng.integers(0, 1 + size // 10)).astype(np.uint64)))
                both = len(np.intersect1d(one, two))
                if 100 * both < percent * (len(one) + len(two) - both) or np.array_equal(one, two):
                    continue
                share = np.uint64(rng.integers(0, 11))
                keys = [prefix_keys(s, s % np.uint64(10) < share, percent) for s in (one, two)]
                assert len(np.intersect1d(*keys)), (percent, size, share)
                assert max(map(len, keys)) <= 8 * size + 8


def test_remembered_words_are_bounded_in_bytes():
    def spell(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([ord(c) for w in new for c in w], dtype=np.int32), np.array(list(map(len, new)))

    cache = WordCache(spell, limit=200_000)
    for k in range(60):
        texts = [["the", "z" * 5000, *(f"w{k}-{i}" for i in range(200))], [], ["the"]]
        assert ["".join(map(chr, ids)) for ids in cache.ids(texts)] == ["".join(t) for t in texts]
        assert cache.size < 300_000 and "z" * 5000 not in cache.known and "the" in cache.known
    assert cache.size == sum(len(w) + len(ids) + 200 for w, ids in cache.known.items())


def test_hashed_words_equal_the_library_and_are_bounded(monkeypatch):
    definition = open(tokenizer_file("word_bpe_49k.json")).read()
    this, library, rng = WordPieceCoder(definition), Tokenizer.from_str(definition), random.Random(8)
    this.words.most_words, this.words.most_ids = 500, 2000
    # Letters and signs made up for this test: signs in runs, contractions, capitals, numbers and characters that compose.
    letters = list("aeeinorst  \n\t,.,.;''#$(T'SÉİßªº½9\xa0")
    for wide in ("", "e\u0301Σς\u0338=中한🙂"):
        for _ in range(20):
            texts = ["".join(rng.choices([*letters, *wide], k=rng.choice([0, 3, 60, 400]))) for _ in range(40)] + ["the end, the " + "ab" * 300]
            wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
            assert [ids.tolist() for ids in this.encode(texts)] == wanted
            assert len(this.words.hashes) < 500 + sum(len(t) for t in texts) and len(this.words.places) == len(this.words.hashes)
    this.encode(["the"])
    assert len(this.words.hashes) <= 501 and len(this.words.ids) <= 2001
    monkeypatch.setattr("riverbed.llm.wordpieces.PART_LETTERS", 100)
    assert this.encode([" ".join(texts)])[0].tolist() == library.encode(" ".join(texts), add_special_tokens=False).ids


def test_minimum_cut_is_the_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 5)) for a, b in combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side, costs=costs, edges=edges):
            return sum(c[0] if not s else c[1] for c, s in zip(costs, side, strict=True)) + sum(w for a, b, w in edges if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut([(float(a), float(b)) for a, b in costs], edges)) == best


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>Some <i>it</i>alic  text.<p>Second.<aside>Read more</aside><form>Your name</form><section class="comments"><p>Nice!</p></section></article>
    <footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "A & B Some italic text. Second."
    assert main_text("") == "" and main_text("<p" * 3000) == ""


def test_wrappers_named_like_boilerplate_keep_the_article():
    line = "The river rose again in the night and by morning the lower road was under water. "  # invented
    body, article = f"<h1>Flood</h1><p>{line * 3}</p><p>{line * 2}</p>", " ".join(["Flood", *[line.strip()] * 5])
    for wrapper in ('div class="content has-sidebar"', 'div class="has-sidebar"', 'article class="post comments-open"', 'div id="sidebar-left"', "form"):
        page = f"<nav><a href=/>Home</a></nav><{wrapper}>{body}<div class=share><a href=/s>Share</a></div></{wrapper.split()[0]}><footer>x</footer>"
        assert main_text(page) == article, wrapper
    assert main_text('<div class="layout sidebar-right"><article><p>Short.</p></article><div class="sidebar">More</div></div>') == "Short."
    # The names still count where the text is beside an article.
    comment = f'<li class="comment"><article class="comment-body"><p>{line * 4}</p></article></li>'
    teaser = f"<article><h3>Next</h3><p>{line}</p></article>"
    assert main_text(f'<article>{body}</article><div class="related">{teaser * 2}</div><ol id="comments">{comment * 5}</ol>') == article


def test_only_hidden_elements_are_unseen():
    assert main_text('<main aria-hidden="false"><p>All of it.</p></main>') == "All of it."
    assert main_text('<article title="Hidden gems"><p>See <a href="/hidden-valley" data-hidden=no>the<br>valley</a> now.</p></article>') == "See the valley now."
    page = """<article><p>One<span hidden> x</span>, <b aria-hidden="true">x</b>two.<p style="display: none">x<p HIDDEN>x<i>x</i><p title='a "hidden" one'>Three.</article>"""
    assert main_text(page) == "One, two. Three."


def test_elements_inside_lines_and_custom_elements():
    assert main_text("<article><p>Before.</p><svg-icon></svg-icon><video-player></video-player><p>After.</p></article>") == "Before. After."
    assert main_text("<article><p>one<img src=x>two <x-term>three</x-term>.</p></article>") == "onetwo three."
    assert main_text("<cookie-banner>We use cookies.</cookie-banner><main><p>Text.</p></main>") == "Text."


def test_pages_without_article_elements():
    line = "The river rose again in the night and by morning the lower road was under water. "  # invented
    menu, end = "<div><a href=/>Home</a> | <a href=/a>About us</a></div>", "<div>&copy; 2024 Example Company</div>"
    assert main_text("<h1>Flood</h1><p>The road is closed.</p><p>Stay home.</p><p>Help is near.</p>") == "Flood The road is closed. Stay home. Help is near."
    page = f"{menu}<div><h2>Flood</h2><div>{line}</div><div>Yes.</div><div>{line}</div></div>{end}"
    assert main_text(page) == f"Flood {line}Yes. {line}".strip()
    # By its own costs the short line would go; only the cut keeps it with its neighbours.
    blocks = blocks_of(page)
    alone = {b.text: costs(b, known, PLAIN_WEIGHTS) for b, known in zip(blocks, features(blocks), strict=True)}
    assert alone["Yes."][0] < alone["Yes."][1]


def test_marked_pages_teach_the_classifier(spark):
    line = "words of an invented page " * 6
    marked = f"<article><p>{line}</p><p>{line}</p></article><div>Buy this now, it is cheap today</div><footer>x</footer>"
    df = spark.createDataFrame([(k, marked, "mine") for k in range(40)] + [(40, None, "mine"), (None, "", "mine")], "page_id long, html string, text string")
    learned = learn_weights(df, "page_id", "html")
    assert learned != PLAIN_WEIGHTS and learned[1] > 0
    assert learn_weights(df.limit(0), "page_id", "html") == PLAIN_WEIGHTS == learn_weights(df.where("page_id = 40"), "page_id", "html")
    got = extract_text(df, "html", learned=learned)
    assert sorted(r.text for r in got.collect()) == ["", ""] + [f"{line}{line}".strip()] * 40
    assert extract_text(df.limit(0), "html").count() == 0


def test_nearest_neighbours_find_what_all_pairs_find(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 12)).round(3)
    vectors[100:140] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id % 50 = 0"), "vec_id", "embedding", 5, shard_rows=200).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        order = sorted((i for i in range(600) if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:5]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(order) & set(own.vec_id))
    assert hits >= 0.9 * 60
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_languages_and_quality(spark):
    rng = random.Random(8)
    made = {"aa": "abcde", "bb": "vwxyz"}  # two invented languages with letters of their own
    samples = {lang: [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(40)] for lang, letters in made.items()}
    df = spark.createDataFrame([(1, "abca ebcd acde", 0.5), (2, "vwxy zyxw", 0.5), (3, None, 0.5), (4, "12 !?", 0.5), (5, "Щука плыла домой", 0.5)], "n int, text string, score double")
    got = {r.n: (r.lang_pred, r.accepted) for r in identify_languages(df, "text", learn_languages(samples)).collect()}
    assert got[1] == ("aa", True) and got[2] == ("bb", True) and got[3] == got[4] == ("und", False) and not got[5][1]

    texts = samples["aa"] + samples["bb"]
    scored = {r.n: r.score for r in score_quality(df, "text", train(texts, np.arange(80) < 40)).collect()}
    assert scored[1] > 0.5 > scored[2] and 0 <= scored[3] <= 1


def test_urls(spark):
    urls = ["https://A.example.org/es/1?x", "http://example.org/en/12", "x://sub.org/", "http://b.com/de/9", "http://b.com/fr/9#a", "no host", None, "http://c.net", "http://notorg/"]
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, "url").collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3][3] == "block" and got[4][3] == "allow"
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[7][:3] == ("c.net", "", None) and got[8][2] is None


def plain_shares(templates: dict[tuple[str, str], tuple[int, int]], start: dict[str, float]) -> dict[tuple[str, str], float]:
    """Shares of blocked URLs by (host, template), one template at a time; values are (blocked, listed) URLs."""
    counts: dict = {}
    for (host, template), (blocked, listed) in templates.items():
        parts = template.split("/")
        for depth in range(1, len(parts) + 1):
            b, n = counts.get((host, *parts[:depth]), (0, 0))
            counts[(host, *parts[:depth])] = b + blocked, n + listed

    def step(branch):
        b, n = counts[branch]
        return math.floor(math.asin(math.sqrt((b + 0.5) / (n + 1))) / (math.pi / 2) * 4)

    shares = {}
    for host, template in templates:
        share, parts = start[template], template.split("/")
        for depth in range(1, len(parts) + 1):
            own = (host, *parts[:depth])
            if not counts[own][1]:
                continue
            like = [counts[c] for c in counts if c[:-1] == own[:-1] and len(c) > 1 and counts[c][1] and step(c) == step(own)]
            b, n = (sum(x) for x in zip(*like, strict=True))
            if abs(b - n * share) > 2 * math.sqrt(n * max(share * (1 - share), 0.01)):
                share = (b + 4 * share) / (n + 4)
        shares[host, template] = share
    return shares


def test_url_templates_equal_a_plain_version(spark):
    rng = random.Random(31)
    urls = [f"http://{host}/{lang}/{kind}/{rng.randrange(1000)}" for host in ("a.com", "b.org", "example.org", "c.net", "d.net")
            for lang in ("de", "fr", "es", "en") for kind in ("news", "shop", "tag") for _ in range(rng.randint(1, 9))]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), "url").collect()
    assert len(got) == len(urls) and {r.template for r in got} == {f"/{lang}/{kind}/*" for lang in ("de", "fr", "es", "en") for kind in ("news", "shop", "tag")}
    own: dict = {}
    for r in got:
        blocked, listed = own.get((r.host, r.template), (0, 0))
        own[r.host, r.template] = blocked + (r.rule is not None and r.verdict == "block"), listed + (r.rule is not None)
    pooled: dict = {}
    for (_, template), (blocked, listed) in own.items():
        b, n = pooled.get(("", template), (0, 0))
        pooled["", template] = b + blocked, n + listed
    overall = sum(b for b, _ in own.values()) / sum(n for _, n in own.values())
    elsewhere = {t: share for (_, t), share in plain_shares(pooled, {t: overall for _, t in pooled}).items()}
    expected = plain_shares(own, elsewhere)
    for r in got:
        assert r.blocked_share == pytest.approx(expected[r.host, r.template])
        assert r.rule or r.verdict == ("block" if r.blocked_share > 0.5 else "allow")
    # Hosts without a listed URL are told apart by their templates.
    assert len({r.blocked_share for r in got if r.host == "c.net"}) > 1
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), "url").count() == 0


def test_chats_keep_the_longest(spark):
    # Conversations invented for this test: 1 and 2 begin like 3; 5 equals 4; 6 logs a turn twice.
    said = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["yo", None], 5: ["yo", None], 6: ["solo", "solo"]}
    rows = [(c, k, "user" if k % 2 == 0 else None, t) for c, turns in said.items() for k, t in enumerate(turns)] + [(6, 0, "user", "solo")]
    got = {r.conv_id: r.text for r in rendered_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {3, 4, 6}
    assert got[4] == "<|im_start|>user\nyo<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"


def test_chats_equal_a_plain_version(spark):
    # Conversations invented for this test: many begin alike, some lack a turn number, log turns twice or count from far away.
    rng, logged = random.Random(12), {}
    for conv in range(150):
        start = rng.choice([0, 0, 0, 995, -3])
        said = {(start + k, rng.choice(["user", None]) if rng.random() < 0.1 else "user", rng.choice("ab") if k else "a") for k in range(rng.randint(1, 6))}
        logged[conv] = said | ({(None, "system", "s")} if rng.random() < 0.3 else set())
    logged[200] = {(k, "user", "long") for k in range(2500)}
    logged[201] = {(k, "user", "long") for k in range(1200)}  # the beginning of the one before
    rows = [(c, *turn) for c, said in logged.items() for turn in said for _ in range(rng.choice([1, 1, 2]))]
    got = rendered_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()

    def ordered(said):
        return sorted(said, key=lambda t: (t[0] is not None, t[0] or 0))

    turns = {c: ordered(said) for c, said in logged.items()}
    expected = {c for c, own in turns.items() if not any(
        other[: len(own)] == own and (len(other) > len(own) or d < c) for d, other in turns.items() if d != c)}
    assert {r.conv_id for r in got} == expected and 201 not in expected
    assert len([r for r in got if r.conv_id != 200]) == len(expected) - 1
    for conv in expected:
        text = "".join(r.text for r in sorted((r for r in got if r.conv_id == conv), key=lambda r: r.part))
        assert text == "".join(f"<|im_start|>{role or 'unknown'}\n{text}<|im_end|>\n" for _, role, text in turns[conv])
    assert [r.part for r in sorted((r for r in got if r.conv_id == 200), key=lambda r: r.part)] == [0, 1, 2]


def test_turns_without_a_conversation_are_set_aside(spark):
    # Turns invented for this test.
    rows = [(None, 0, "user", "one"), (1, 0, "user", "hi"), (None, 1, "user", "two"), (None, 0, "user", "one")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.text) for r in rendered_chats(turns).collect()] == [(1, "<|im_start|>user\nhi<|im_end|>\n")]
    assert sorted(r.text for r in stray_turns(turns).collect()) == ["one", "one", "two"]

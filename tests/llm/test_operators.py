"""The corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from podium.llm import (
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    nearest_neighbours,
    simhash_dedup,
    source_mixing,
    toxicity,
)
from podium.llm.common import connected_components, draw_by_class
from podium.llm.document_fingerprints import compare, fingerprint, fingerprint_column, likeness_column, versions_column

DOCS = "doc_id long, text string, source string, hash string"
LONG = "word and more " * 20_000


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_lines_on_many_sites_stay_once(spark):
    rows = [(i, f"own {i}\n  shared \n\nrare {i % 3}", f"site{i % 7}", "x") for i in range(40)]
    rows += [(100, None, "site1", "x"), (101, "", None, "x"), (102, LONG, "site1", "x"), (None, "shared", None, "x"), (3, rows[3][1], "site3", "x")]
    out = line_dedup.remove_shared_lines(spark.createDataFrame(rows, DOCS), min_sites=5).collect()
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    assert len(out) == len(rows)
    for r in out:
        source = next(t for i, t, s, _ in rows if i == r["doc_id"] and s == r["source"])
        if source is None:
            assert r["text"] is None
            continue
        # The first place is the null id, which sorts before all others.
        kept = [x for x in source.split("\n") if not x.strip() or len(sites[x.strip()]) < 5 or (r["doc_id"] is None and x == "shared") or (r["doc_id"] in (0, 1, 2) and "rare" in x)]
        assert r["text"] == "\n".join(kept)
        assert r["removed_lines"] == len(source.split("\n")) - len(kept)
    assert line_dedup.remove_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_near_threshold_sites_are_counted_exactly(spark):
    rows = [(i, f"line {n}", f"s{i}", "") for n in range(3, 8) for i in range(n)]
    out = line_dedup.remove_shared_lines(spark.createDataFrame(rows, DOCS), min_sites=5).collect()
    assert Counter(r["text"] for r in out if r["text"]) == {"line 3": 3, "line 4": 4, "line 5": 1, "line 6": 1, "line 7": 1}


@pytest.mark.parametrize("seed", range(5))
def test_budget_is_met_with_available_documents(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 900), 60)
    counts = [rng.randint(1, 40) for _ in lengths]
    total = sum(a * b for a, b in zip(lengths, counts))
    budget = rng.randint(total // 4, total)
    taken = source_mixing.fit_budget(lengths, counts, budget, window=2000)
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    assert budget - sum(a * b for a, b in zip(lengths, taken)) in (0, 1)


@pytest.mark.parametrize("seed", range(6))
def test_single_documents_reach_the_best_sum(seed):
    rng = random.Random(seed)
    # One document per length, and in half of the cases only even lengths or very few.
    lengths = rng.sample(range(2, 3000, 1 + seed % 2), [200, 12][seed % 3 == 0])
    budget = rng.randint(sum(lengths) // 5, sum(lengths) - 1)
    sums = 1
    for length in lengths:
        sums |= sums << length
    best = (sums & ((1 << budget + 1) - 1)).bit_length() - 1
    taken = source_mixing.fit_budget(lengths, [1] * len(lengths), budget)
    assert set(taken) <= {0, 1} and sum(a * b for a, b in zip(lengths, taken)) == best


def test_small_budget_is_a_best_subset_sum():
    assert source_mixing.fit_budget([5, 7, 11], [1, 1, 1], 13) == [1, 1, 0]
    assert source_mixing.fit_budget([5], [3], 4) == [0]
    assert source_mixing.fit_budget([0, 2], [3, 1], 1)[1] == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(0, 40)), rng.choice("aaaab") if i % 9 else None, "") for i in range(600)]
    rows += [(900, None, "c", ""), (901, "tiny", "d", ""), (901, "tiny", "d", "")]
    docs = spark.createDataFrame(rows, DOCS)
    out = source_mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, (1, 2, 3, 1, 2)))
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while True:  # share, stop at three times the size, share the rest again
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            target |= share
            break
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        free -= over
    taken = Counter()
    for r in out:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    again = source_mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    assert source_mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(25)]
    texts = [None, "", " \t", "One two", "one TWO", LONG]
    for text in base:
        texts += [text, text, text + " end", text.upper()]
    rows = [(i, t, "s", "") for i, t in enumerate(texts)]
    out = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [simhash_dedup.simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [out[i]["component_id"] for i in range(len(texts))] == root
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows + rows[:3], DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(14)
    a, b, c = (words(rng, 300) for _ in range(3))
    near = a + " end"
    assert 0 < (simhash_dedup.simhash(a) ^ simhash_dedup.simhash(near)).bit_count() <= 4
    rows = [(3, a, "s", ""), (5, a, "s", ""), (5, b, "s", ""), (6, near, "s", ""), (6, c, "s", "")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(3, a), (5, b), (6, c)} and len(kept) == 3


def test_index_lists_find_every_near_fingerprint(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints]
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, print long")
    links = {(r["a"], r["b"]) for r in simhash_dedup.fingerprint_links(nodes).collect()}
    near = {(i, i + 150) for i in range(150) if (prints[i] ^ prints[i + 150]).bit_count() <= 4}
    assert {tuple(sorted(x)) for x in links} == near


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7)]
    out = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert out == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_fingerprints_locate_edits(spark):
    rng = random.Random(5)
    paragraphs = [words(rng, 30) for _ in range(30)]
    text = "\n".join(paragraphs)
    changed = "\n".join([*paragraphs[:10], "new one", *paragraphs[10:20], words(rng, 30), *paragraphs[21:]])
    likeness, gone, new = compare(fingerprint(text), fingerprint(changed))
    assert (gone, new) == ([20], [10, 21]) and 0.9 < likeness < 1
    assert compare(fingerprint(None), fingerprint("")) == (1.0, [], [])
    assert compare(fingerprint(""), fingerprint("\n"))[0] == compare(fingerprint(" "), fingerprint(None))[0] == 0
    assert fingerprint("a b") != fingerprint("a  b") and compare(fingerprint(""), fingerprint("x"))[0] == 0
    frame = spark.createDataFrame([(text, changed), (None, LONG)], "a string, b string")
    rows = frame.select(likeness_column(fingerprint_column(frame.a), fingerprint_column(frame.b)).alias("x")).collect()
    assert [r["x"] for r in rows] == [likeness, 0.0]


def _examples(rng: random.Random, n: int) -> list[tuple[int, str, int]]:
    rows = []
    for i in range(n):
        # An invented word marks the texts that count as toxic here.
        bad = i % 5 == 0
        text = words(rng, 30).split() + (["zzbadword", "zzworse"] if bad else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(bad)))
    return rows


def test_toxicity_finds_marked_texts(spark):
    rows = _examples(random.Random(6), 300)
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(frame, frame.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, LONG, None)], frame.schema)
    out = {r["doc_id"]: r for r in toxicity.score(frame.unionByName(odd), model).collect()}
    assert all((out[i]["toxicity"] >= 0.5) == bool(label) for i, _, label in rows)
    assert out[900]["toxicity"] == out[901]["toxicity"] < 0.5
    none = toxicity.fit(frame, frame.limit(0))
    assert {r["toxicity"] for r in toxicity.score(frame, none).collect()} == {0.0}


def test_neighbours_equal_brute_force():
    rng = random.Random(7)
    model = toxicity.Neighbours({str(i): i for i in range(20)}, np.linspace(1, 3, 20), 10)
    draw = lambda: Counter(rng.choices(range(20), k=rng.randint(0, 6)))
    examples = [(i, rng.randint(0, 1), draw()) for i in range(500)]
    model.index(examples)

    def dense(counts):
        terms, weights = model.vector(counts)
        out = np.zeros(21)
        out[terms] = weights
        return out

    table = np.array([dense(c) for _, _, c in examples])
    for _ in range(50):
        query = draw()
        best, cosines = model.nearest(*model.vector(query))
        exact = np.sort(table @ dense(query))[::-1][:10]
        found = np.repeat(cosines, model.size[best].astype(int))[:10]
        np.testing.assert_allclose(found, exact, atol=1e-9)


def test_votes_become_probabilities():
    # Six in ten examples with term 0 are marked, three in ten with term 1, none of the others.
    model = toxicity.Neighbours({"a": 0, "b": 1}, np.array([2.0, 2.0]), 31)
    model.index([(i, int(i % 10 < most), Counter(terms)) for terms, most in (([0], 6), ([1], 3), ([], 0)) for i in range(200)])
    scores = [model.score(Counter(terms))[0] for terms in ([0], [1], [])]
    np.testing.assert_allclose(scores, [0.6, 0.3, 0.0], atol=0.05)
    best, cosines = np.array([0, 1]), np.array([1.0, 0.5])
    model.size, model.toxic, model.prior = np.array([2.0, 1.0]), np.array([0.5, 0.0]), 0.0
    # Without its own marked example an entry has one vote left, which isn't marked.
    assert model.share(best, cosines, own=0, label=1) == 0 < model.share(best, cosines)


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    stems = {"aa": ["the", "thing", "with"], "bb": ["der", "schön", "nicht"]}
    rows = [(i, " ".join(rng.choices(stems[k], k=rng.randint(5, 200))), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    odd = [(900, None, "aa"), (901, " 12 !", "bb"), (902, "the thing " * 9000, None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    network = language_id.fit(frame.where("doc_id < 120 or doc_id >= 900"))
    out = {r["doc_id"]: r for r in language_id.predict(frame, network).collect()}
    assert np.mean([out[i]["lang_pred"] == k for i, _, k in rows if i >= 120]) > 0.95
    assert [out[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert language_id.fit(frame.limit(0)) is None


def test_rare_classes_are_learnt(spark):
    rng = random.Random(15)
    stems = {"aa": ["the", "thing", "with"], "bb": ["žluť", "kůň", "příliš"]}
    rows = [(i, " ".join(rng.choices(stems[k], k=60)), k) for i in range(6000) for k in ["bb" if i % 300 == 0 else "aa"]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(frame, max_documents=200, least_documents=50, epochs=30)
    found = language_id.predict(frame.where("doc_id % 100 = 0"), network).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
    drawn, sizes, taken = draw_by_class(frame.select("doc_id", "lang"), "lang", 200, 50, 1)
    assert sizes == {"aa": 5980, "bb": 20} and taken == {"aa": 180, "bb": 20}
    assert Counter(r["lang"] for r in drawn.collect()) == taken


def test_toxicity_keeps_its_level_when_the_rare_label_is_drawn_more(spark):
    # An invented word stands in all texts with label 1 and in as many others.
    rows = [(i, "zzbadword here" if i % 50 < 2 else "plain words", int(i % 50 == 0)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(frame, frame, max_examples=500, least_examples=100)
    assert model.toxic @ model.size == pytest.approx(100)
    out = toxicity.score(frame.limit(50), model).collect()
    assert all(0.3 < r["toxicity"] < 0.7 if "zz" in r["text"] else r["toxicity"] < 0.1 for r in out)


def test_texts_like_the_target_score_lower(spark):
    rng = random.Random(9)
    rows = [(i, ("abc abd " if i % 2 else "xyz zyx ") * rng.randint(1, 30)) for i in range(100)] + [(200, None), (201, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    models = lm_scoring.fit(docs.where("doc_id % 2 = 1 and doc_id < 50"), docs)
    out = {r["doc_id"]: r for r in lm_scoring.score(docs, models).collect()}
    assert max(out[i]["difference"] for i in range(51, 100, 2)) < min(out[i]["difference"] for i in range(50, 100, 2))
    assert out[200]["tokens"] == 1 and np.isfinite(out[201]["difference"])
    # Each context's probabilities add up to one.
    cube = 2.0 ** -models.target.astype(float).reshape((models.symbols,) * 3)
    np.testing.assert_allclose(cube.sum(axis=-1), 1, atol=1e-4)


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>One <b>bold
word<p>Two<br>lines</p><div class="comments"><p>First!</p></div></article><aside>Side</aside><footer>&copy; x</footer>"""


def test_pages_keep_their_article(spark):
    loose = "<div>Site name</div><p>Text {0}</p><p>Same</p><form>Mail</form>"
    rows = [(1, "http://a.x/b/1", PAGE), (2, "http://a.x/c/1", loose.format(1)), (3, "http://a.x/c/2?q", loose.format(2))]
    rows += [(4, None, loose.format(3)), (5, "http://b.x/", None), (6, "http://b.x/1", ""), (7, "http://c.x/1", "<p>A"), (8, "http://c.x/2", "<p>A")]
    out = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in out.collect()} == {
        1: "Head & line\nOne bold word\nTwo lines",
        2: "Text 1",
        3: "Text 2",
        4: "Site name\nText 3\nSame",
        5: "",
        6: "",
        7: "A",
        8: "A",
    }


def test_articles_that_stand_on_both_pages_go(spark):
    # Made-up pages: the same marked notice on each, a quoted line in both articles, and two copies.
    page = "<article><p>About us</p></article><article><p>Quote</p><p>Story {}</p></article><p>Loose {}</p>"
    rows = [(i, f"http://a.x/s/{i}", page.format(i, i)) for i in (1, 2)] + [(i, f"http://b.x/{i}", page.format(3, i)) for i in (3, 4)]
    out = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    copy = "About us\nQuote\nStory 3"
    assert {r["page_id"]: r["text"] for r in out.collect()} == {1: "Quote\nStory 1", 2: "Quote\nStory 2", 3: copy, 4: copy}


def test_main_text_around_articles_stays():
    page = """<div>Site</div><main><h1>Head</h1><article><p>Body</p><article class="comment"><p>First!</p></article><p>More</p></article>
    <article class="teaser big"><article><p>Other</p></article><p>news</p></article><p>End</p></main><p>Loose</p>"""
    assert html_extraction.page_lines(page) == (["Head", "Body", "More", "End"], ["Site", "Loose"])
    body = "<main><p>Body</p><article class='related-story'>Other</article></main>"
    assert html_extraction.page_lines(body) == (["Body"], [])


def test_unshared_lines_match_a_plain_alignment():
    rng = random.Random(10)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randint(0, 9)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert len(html_extraction.unshared(a, b)) == len(a) - table[-1, -1]


@pytest.mark.parametrize("scaled", [False, True])
def test_nearest_vectors_recall(spark, scaled):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if scaled:
        x *= rng.uniform(0.5, 2, (600, 1))
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] * 24), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest_neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    found = defaultdict(list)
    for r in sorted(out, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(x[r["query_id"]] @ x[r["vec_id"]])
    hits = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found[q]))
    assert hits / 300 >= 0.9 and set(found) == set(range(0, 600, 20))
    assert nearest_neighbours.nearest(vectors.limit(0), vectors).count() == 0


def _share_found(spark, x: np.ndarray, queries: np.ndarray, **options) -> float:
    """The share of the 10 true neighbours of each query that is found."""
    frames = [
        spark.createDataFrame([(i + at, v.tolist()) for i, v in enumerate(t)], "vec_id long, embedding array<double>")
        for t, at in ((x, 0), (queries, 10_000))
    ]
    found = {(r["query_id"] - 10_000, r["vec_id"]) for r in nearest_neighbours.nearest(*frames, k=10, **options).collect()}
    true = np.argsort(-(queries @ x.T), axis=1)[:, :10]
    return np.mean([(i, int(j)) in found for i, row in enumerate(true) for j in row])


@pytest.mark.parametrize("options", [{}, {"whole": 0}, {"whole": 50}])
def test_long_vectors_hide_no_neighbours(spark, options):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(1500, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 50
    assert _share_found(spark, x, rng.normal(size=(40, 24)), **options) >= (0.9 if options else 1)


def test_queries_far_from_all_vectors_find_the_nearest(spark):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(800, 24)) * 0.05
    x[:, 0] += 1
    assert _share_found(spark, x, -x[:20], whole=0) == 1


def test_groups_of_vectors_and_queries_are_bounded(spark):
    index, asked = (spark.range(n).selectExpr("id vec_id", "array(1D) embedding", f"id % {m} bucket") for n, m in ((400, 2), (900, 3)))
    rows = nearest_neighbours._dealt(index, asked, {0: 200, 1: 200}, {0: 300, 1: 300, 2: 300}, 50, 60).collect()
    groups = defaultdict(lambda: ([], []))
    for r in rows:
        groups[r["group"]][r["asks"]].append(r["vec_id"])
    # Parts are drawn by a hash, so they are only about equal.
    assert max(len(g[0]) for g in groups.values()) < 100 and max(len(g[1]) for g in groups.values()) < 120
    pairs = Counter((q, v) for vectors, queries in groups.values() for q in queries for v in vectors)
    assert pairs == Counter((q, v) for q in range(900) for v in range(400) if q % 3 == v % 2)


def test_versions_carry_the_same_fingerprints_as_single_texts(spark):
    # Made-up texts: a chain in which each row's last text opens the next row.
    chain = ["one two three four five six seven eight nine ten", "one two", None, "", "a\nb"]
    rows = [(i, chain[i], chain[i + 1]) for i in range(4)]
    df = spark.createDataFrame(rows, "i int, a string, b string").coalesce(1)
    got = df.select("i", versions_column(df.a, df.b).alias("v")).orderBy("i").collect()
    for (_, a, b), row in zip(rows, got, strict=True):
        prints = [fingerprint(x) for x in (a, b)]
        assert [v["fingerprint"] for v in row["v"]] == prints
        assert [v["likeness"] for v in row["v"]] == [1.0, compare(*prints)[0]]


def test_shared_lines_with_tabs_and_carriage_returns(spark):
    # The same made-up line on six sites, written with different white space around it.
    edges = ["{}", "\t{}", "{}\r", " {} ", "{}\t \r", "\f{}"]
    rows = [(i, f"Own words {i}\n" + e.format("All rights reserved"), f"site{i}") for i, e in enumerate(edges)]
    out = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=6)
    assert sorted(r["removed_lines"] for r in out.collect()) == [0, 1, 1, 1, 1, 1]


def test_numerals_are_no_letters():
    assert not language_id.has_letter("½ ② ³ 12 _ !") and not language_id.has_letter("")
    assert language_id.has_letter("12 ж") and language_id.has_letter("文")

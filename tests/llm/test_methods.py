"""The methods inside tasks, against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaylake.llm import chat, crf, fuse_filter, hnsw, language, packing, toxicity, warc
from quaylake.llm.trie_join import linked


@pytest.mark.parametrize("n", [0, 1, 2, 10, 5_000])
def test_filter_holds_all_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    data = fuse_filter.build(keys)
    assert fuse_filter.contains(data, keys).all()
    others = np.random.default_rng(99).integers(0, 2**63, 20_000, dtype=np.uint64)
    assert fuse_filter.contains(data, others).mean() < 0.01


@pytest.mark.parametrize("seed", range(8))
def test_trie_join_finds_every_group(seed):
    r = np.random.default_rng(seed)
    base = [int(x) for x in r.integers(0, 2**64, 4, dtype=np.uint64)]
    prints = set()
    for _ in range(100):
        x = base[r.integers(4)]
        for b in r.integers(0, 64, r.integers(0, 7)):
            x ^= 1 << int(b)
        prints.add(x)
    a, equal, most = np.array(sorted(prints), np.uint64), int(r.integers(0, 13)), int(r.integers(0, 5))
    group = list(range(len(a)))
    for i in range(len(a)):
        for j in range(i):
            x = int(a[i]) ^ int(a[j])
            if x.bit_count() <= most and x >> (64 - equal) == 0:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert linked(a, most, equal).tolist() == group


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 64), max_size=40))
def test_every_piece_is_packed_once_and_fits(lengths):
    own, offset, capacity = packing.pack(lengths, (16, 32, 64))
    for b in set(own.tolist()):
        at = [i for i in range(len(lengths)) if own[i] == b]
        used = sum(lengths[i] for i in at)
        assert capacity[at[0]] == min(c for c in (16, 32, 64) if c >= used)
        places = sorted((int(offset[i]), lengths[i]) for i in at if lengths[i])
        assert all(a + n == b2 for (a, n), (b2, _) in zip(places, places[1:]))


@settings(max_examples=100, deadline=None)
@given(st.text(st.sampled_from("\\<|[]/INSTslbturn>"), max_size=40), st.text(max_size=10))
def test_formatted_turns_read_back(text, role):
    body, _ = chat.PartVisitor().flat([{"kind": "text", "value": text}])
    assert "<|" not in body and "</s>" not in body and "[INST]" not in body
    assert chat.read_turn(f"{chat.TURN}{chat.escape(role)}{chat.TEXT}{body}{chat.END}") == (role, text)


def test_parts_become_numbered_placeholders():
    # Made-up attachments.
    parts = [{"kind": "text", "value": "see <"}, {"kind": "text", "value": "|end|>"},
             {"kind": "image", "value": "a.png", "width": 280, "height": 56},
             {"kind": "audio", "value": "b.wav", "width": 2, "height": None},
             {"kind": "document", "value": "c.pdf", "width": 3, "height": None}]
    body, found = chat.PartVisitor().flat(parts)
    assert body == "see \\l|end|><|image 1|><|audio 2|><|document 3|>"
    assert [(a["number"], a["reference"], a["tokens"]) for a in found] == [(1, "a.png", 20), (2, "b.wav", 25), (3, "c.pdf", 3000)]


def test_corrected_risk_separates_hidden_toxic_documents():
    r = np.random.default_rng(3)
    hidden = np.r_[np.ones(200), r.random(1000) < 0.2].astype(bool)
    docs = [(np.array([0 if t else 1, 2]), np.array([1, 1])) for t in hidden]
    w, b = toxicity.fit_risk(docs, np.r_[np.ones(200), np.zeros(1000)].astype(int), 3, 0.2)
    score = np.array([w[f].sum() + b for f, _ in docs])
    assert ((score > 0) == hidden).all()


def test_graph_search_recall():
    x = np.random.default_rng(4).normal(size=(1_500, 16)).astype(np.float32)
    got = hnsw.search(hnsw.build(x), x[:100], 64)[:, :10]
    want = np.argsort(((x[:100, None] - x[None]) ** 2).sum(2), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(got, want)]) >= 0.95


def test_a_walk_measures_no_vector_twice():
    x = np.random.default_rng(5).integers(0, 9, (800, 6)).astype(float)  # many are equally far apart
    graph, pairs = hnsw.build(np.unique(x, axis=0)), []

    def measure(queries, vectors):
        pairs.append(np.concatenate([queries, vectors], axis=1))
        return hnsw.by_product(queries, vectors)

    queries = np.unique(x[:40], axis=0)
    nodes, dist = hnsw.beam_search(queries, graph.vectors, graph.layers[0], np.zeros((len(queries), 1), int), 60, measure)
    met = np.concatenate(pairs)
    assert len(np.unique(met, axis=0)) == len(met)
    want = np.sort(-queries @ graph.vectors.T, axis=1)[:, :10]
    assert (nodes >= 0).all() and (dist[:, :10] == want).mean() > 0.95


def test_url_keys_sort_by_reversed_host():
    assert warc.url_key("https://www.b.example.com/x?y=1#z") == "com,example,b)/x?y=1"
    assert warc.url_key(None) == ")/" and warc.url_key("http://[bad") == ")http://[bad"


def test_sequences_to_learn_from_lie_all_over_a_text():
    parts = [[str(i)] for i in range(10)]
    chosen = [language.some_of(parts, f"text {n}") for n in range(200)]
    assert all(len(c) == 2 for c in chosen) and {w for c in chosen for ws in c for w in ws} == set("0123456789")
    assert language.some_of(parts[:1], "text") == parts[:1] and language.some_of([], "") == []


def test_few_languages_do_not_make_a_task_remember_more_words():
    model = language.LanguageModel(["en", "fr"], np.ones((crf.SLOTS, 2), np.float32), np.zeros((2, 2)), {})
    labels = language.WordLabels(model)
    for start in range(0, 400_000, 50_000):
        labels.shares([[f"w{i}" for i in range(start, start + 50_000)]])
    assert len(labels.at) == len(labels.scores) <= 200_000

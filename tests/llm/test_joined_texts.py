"""Similar sets, phrases and aligned tokens against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from clickscope.llm import collocations, shingle_join, token_alignment

SCHEMA = "doc_id long, text string, lang string, set_id string, n string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(3, 150))) for _ in range(60)]
    template = rng.choices(words, k=150)
    for _ in range(120):  # near copies of one text, some of them near copies of each other
        copy = list(template)
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = [rng.choice([rng.choice(words), "Edit", "swap"])]
        found.append(" ".join(copy))
    found += [found[0], found[0].upper(), "one", "One", "one two", "two, one two. ONE two", None, None, "", " \t\n"]
    return found + ["  a  b", "a \n  b\t", "x▁y", "<|endoftext|> x", "日本 𝄞\x00 x", "word; " * 3000, "y" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("percent", [90, 70])
def test_groups_of_similar_sets(docs, texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        size = min(3, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(sets)))
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    found = shingle_join.shingle_groups(docs, percent=percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert len(set(group)) < len(group) - 20


def test_marks_tell_large_sets_apart(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 4200, np.uint64)
    sets = [base, base[:3950], rng.integers(0, 2 ** 63, 4000, np.uint64), rng.integers(0, 2 ** 63, 4300, np.uint64)]
    rows = [(i, len(s), shingle_join._parity_marks(s).tolist()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "set_id long, n_shingles long, marks array<long>")
    pairs = spark.createDataFrame([(a, b) for b in range(4) for a in range(b)], "a long, b long")
    assert [tuple(r) for r in shingle_join._close_marks(pairs, members, 90).collect()] == [(0, 1)]


def test_phrases(docs, texts):
    counts, total = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = ["en", "fr", "und"][i % 3]
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    wanted = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            longer = [b for q, b in f.items() if len(q) == 3 and b >= 10 and phrase in (q[:2], q[1:])]
            if len(phrase) > 1 and a >= 10 and not any(100 * b >= 50 * a for b in longer):
                score, cut = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        wanted += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:40], 1)]
    found = [tuple(r) for r in collocations.mine_collocations(docs, best=40).collect()]
    assert sorted(found) == sorted(wanted) and len(wanted) > 60


def test_aligned_tokens(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path_a, path_b = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    letters = {ch: n for n, ch in enumerate(_spelled_bytes())}
    texts_links, measures = [], []
    for text in texts:
        one, two = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in one]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                 else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            texts_links.append([])
            measures.append((0, 0, 0, ""))
            continue
        ends_a = {e: i for i, e in enumerate(accumulate(map(len, raw_a)), 1)}
        ends_b = {e: i for i, e in enumerate(accumulate(map(len, raw_b)), 1)}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append("|".join(",".join(map(str, ids)) for ids in (one[i:ends_a[end]], two[j:ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
            links.append((one[i - 1], two[j - 1]))
        texts_links.append(links)
        measures.append((len(one), len(two), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts, best = Counter(link for links in texts_links for link in links), Counter()
    for (_, two), n in counts.items():
        best[two] = max(best[two], n)
    found = token_alignment.alignment_measures(docs, path_a, path_b).orderBy("doc_id").collect()
    for row, links, (n_a, n_b, n_groups, digest) in zip(found, texts_links, measures, strict=True):
        assert tuple(row)[1:] == (n_a, n_b, n_groups, len(links), sum(counts[l] == best[l[1]] for l in links),
                                  sum(counts[l] for l in links), digest)


def test_aligner_keeps_pieces_that_come_again():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.TokenAligner(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), cached=2)
    first = aligner.pieces(["once"]) + aligner.pieces(["again"])
    assert aligner.pieces(["again"]) == first[1:]
    assert set(aligner.cache) == {"", "again"}


def _spelled_bytes():
    """The letter of each byte in a byte-level vocabulary."""
    hidden = iter(range(256, 512))
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(n) if n in shown else chr(next(hidden)) for n in range(256)]


def test_empty_tables_and_null_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    for rows in ([], [(None, "a b c d", None, "", ""), (7, "a b c d", None, "", ""), (7, "a b c d", None, "", ""),
                      (None, None, None, None, None)]):
        odd = spark.createDataFrame(rows, SCHEMA)
        groups = shingle_join.shingle_groups(odd).collect()
        assert sorted((r.n_shingles, r.component_id or -1) for r in groups) == ([(0, -1), (2, 7), (2, 7), (2, 7)] if rows else [])
        assert token_alignment.alignment_measures(odd, *vocabularies).count() == len(rows)
        assert collocations.mine_collocations(odd).count() == 0

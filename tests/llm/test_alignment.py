"""Token alignment against a plain walk over both token rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from acctscope.llm import alignment
from acctscope.llm.units import byte_symbols

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spelled(text):
    """Both tokenizers' ids with the bytes of each, or None where these are not the text's."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FIRST))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND))
    names, symbols = {n: token for token, n in a.get_vocab().items()}, byte_symbols()
    byte = lambda n: bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()
    rows = [(n, bytes(symbols[c] for c in names[n])) for n in a.encode(" " + text, add_special_tokens=False).ids], [(n, byte(n)) for n in b.encode(text)]
    return rows if all(b"".join(part for _, part in row) == (" " + text).encode() for row in rows) else None


def walked(text):
    """Token counts, groups as text, and how often each id pair overlaps."""
    rows = spelled(text) if text else None
    if rows is None:
        return 0, 0, [], Counter()
    spans = []
    for row in rows:
        end, own = 0, []
        for n, part in row:
            own.append((n, end, end + len(part)))
            end += len(part)
        spans.append(own)
    groups, start = [], 0
    for end in sorted({own[2] for own in spans[0]} & {own[2] for own in spans[1]}):
        groups.append("|".join(",".join(str(n) for n, low, high in own if start <= low and high <= end) for own in spans))
        start = end
    return len(spans[0]), len(spans[1]), groups, Counter((a[0], b[0]) for a in spans[0] for b in spans[1] if a[1] < b[2] and b[1] < a[2])


def test_alignment_matches_a_plain_walk(spark):
    draw = random.Random(2)
    # texts made up for the test: blanks, controls, other scripts, spelled special tokens
    parts = [*"aAbtheing1٣ \n\t'S.,<|_-²éİ̱\xa0　\x85\x1c\x00", "<|endoftext|>", "</s>", "<0x0A>", "'ll", "   ", " the", "\U0001f600"]
    texts = [None, "", " ", "▁", "a ▁ b", "the same words", "the same words", "word " * 500, *("".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(200))]
    docs = spark.createDataFrame([(n // 2, text, "clash") for n, text in enumerate(texts)], "doc_id bigint, text string, chunk string").repartition(3)
    plain = [walked(text) for text in texts]
    held = Counter(pair for *_, links in plain for pair in links)
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    expected = Counter()
    for n, (n_a, n_b, groups, links) in enumerate(plain):
        n_best = sum(many for pair, many in links.items() if held[pair] == best[pair[0]])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[n // 2, n_a, n_b, len(groups), sum(links.values()), n_best, sum(many * held[pair] for pair, many in links.items()), digest] += 1
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(docs, os.path.join(folder, FIRST), os.path.join(folder, SECOND))
    assert Counter(map(tuple, found.collect())) == expected
    assert alignment.align_tokens(docs.limit(0), os.path.join(folder, FIRST), os.path.join(folder, SECOND)).collect() == []


def test_pointers_reach_the_last_token_of_long_groups():
    # tokens of three bytes against tokens of two that start one byte later meet only at the end
    a, b = np.append(np.arange(3, 3000, 3), 3001), np.append(np.arange(1, 3001, 2), 3001)
    common = np.intersect1d(a, b)
    first, second = alignment.group_ends(a, b)
    assert (b[first] == common[np.searchsorted(common, a)]).all()
    assert (b[second] == common[np.searchsorted(common, b)]).all()

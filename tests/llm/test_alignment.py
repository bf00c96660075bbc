"""Links between two tokenizers' tokens against a walk over whole texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment, tokens


def spans(ids: list[int], piece) -> list[tuple[int, int, int]]:
    out, end = [], 0
    for i in ids:
        out.append((i, end, end + len(piece(i))))
        end = out[-1][2]
    return out


def test_links_and_counts_equal_a_walk_over_whole_texts(spark, texts, nothing, monkeypatch):
    source, model = tokens.read_tokenizer(), alignment.read_pieces()
    whole, processor = Tokenizer.from_str(source), SentencePieceProcessor(model_proto=model)
    whole.encode_special_tokens = True
    rows = [r for r in texts if len(r[1] or "") < 50_000] + [
        (60, "names <|endoftext|> of <s> special </s> tokens <0x41>", ""), (61, "日本 語՘꟎  é\r\n x▁y ", "")]
    aligner = alignment.Aligner(source, model)
    ends, documents = [], Counter()
    for key, text, _ in rows:
        a = spans(whole.encode(" " + text).ids if text else [], aligner._pieces_a.__getitem__)
        b = spans(processor.encode(text) if text else [], aligner.pieces_b.__getitem__)
        joined = [b"".join(pieces[i] for i, *_ in side) for side, pieces in
                  ((a, aligner._pieces_a), (b, aligner.pieces_b))]
        if text and joined != [(" " + text).encode()] * 2:
            a, b = [], []
        links, at = [], 0
        for i, start, end in a:
            while at < len(b) and b[at][2] <= start:
                at += 1
            k = at
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                          for low, high in zip([0, *common], common))
        ends.append((key, len(a), len(b), len(common), links, groups))
        documents.update(set(links))
    best: dict[int, int] = {}
    for (i, _), n in documents.items():
        best[i] = max(n, best.get(i, 0))
    expected = Counter((key, n_a, n_b, n_groups, len(links), groups, sum(documents[p] == best[p[0]] for p in links),
                        sum(documents[p] for p in links)) for key, n_a, n_b, n_groups, links, groups in ends)
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = alignment.align_tokenizers(docs, source, model)
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert alignment.align_tokenizers(nothing, source, model).isEmpty()


def test_containers_keep_sparse_and_dense_planes():
    draw = np.random.default_rng(1)
    entries = np.unique(np.concatenate([
        draw.integers(0, 3 * alignment.BLOCK_DOCS, 40), np.arange(alignment.BLOCK_DOCS) + 5 * alignment.BLOCK_DOCS]))
    times = draw.integers(1, 9, len(entries))
    got: Counter = Counter()
    for pairs, plane, held, containers in alignment.pack_planes(entries, times):
        assert plane or held.sum() == len(entries)
        at, slot = alignment.unpack(pa.array(containers, pa.binary()))
        for pair, doc in zip(pairs[at].tolist(), slot.tolist()):
            got[pair * alignment.BLOCK_DOCS + doc] += 1 << plane
    assert got == Counter(dict(zip(entries.tolist(), times.tolist())))

"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import numpy as np
import tiktoken

from burdenmart.llm.text import encoded, word_hashes

#: How the vocabulary splits a text before its merges apply.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space inside a run of white space, where a text can't be cut without changing its tokens.
_INSIDE_BLANKS = re.compile(r"\s (?!\S)")


#: UTF-8 bytes of white space in the ASCII range, and the first bytes of other white space.
_MAY_BE_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


class WordTokenizer:
    """Encodes many texts at once, each distinct word of them once.

    A text can be cut before each single space without changing its tokens. Words are told
    apart by 64-bit hashes and their tokens laid out with NumPy, so no Python object is made for
    a word. Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), dtype="<u4")

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of distinct words, each with the space before it: all ids, and the first and
        the number of each word's."""
        sizes = ends - starts
        alone = (sizes == 0) | _MAY_BE_BLANK[data[starts]]
        plain = np.flatnonzero(~alone)
        lengths = sizes[plain] + 1
        last = np.cumsum(lengths)
        places = np.repeat(starts[plain] - 1 - last + lengths, lengths) + np.arange(lengths.sum())
        joined = self._encode(data[places].tobytes().decode("utf-8", "surrogatepass"))
        counts = np.zeros(len(starts), dtype=np.int64)
        firsts = np.zeros(len(starts), dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self._sizes[joined]), last) + 1
        counts[plain] = np.diff(cuts, prepend=0)
        firsts[plain] = cuts - counts[plain]
        ids, total = [joined], len(joined)
        for i in np.flatnonzero(alone).tolist():
            word = self._encode(" " + data[starts[i]:ends[i]].tobytes().decode())
            ids.append(word)
            firsts[i], counts[i] = total, len(word)
            total += len(word)
        return np.concatenate(ids), firsts, counts

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; a missing text has none."""
        out = [np.empty(0, dtype="<u4")] * len(texts)
        heads, tails, chosen = [], [], []
        for i, text in enumerate(texts):
            head, space, tail = (text or "").partition(" ")
            if not space or _INSIDE_BLANKS.search(text):
                out[i] = self._encode(text or "")
            else:
                heads.append(self._encode(head))
                tails.append(encoded(tail))
                chosen.append(i)
        if not chosen:
            return out
        joined = b" " + b" ".join(tails) + b" "
        data = np.frombuffer(joined, dtype=np.uint8)
        ends = np.flatnonzero(data == 32)[1:]
        starts = np.concatenate(([1], ends[:-1] + 1))
        _, first, which = np.unique(word_hashes(joined[1:]), return_index=True,
                                    return_inverse=True)
        ids, firsts, counts = self._distinct(data, starts[first], ends[first])
        counts = counts[which]
        last = np.cumsum(counts)
        tokens = ids[np.repeat(firsts[which] - last + counts, counts) + np.arange(counts.sum())]
        text_ends = np.cumsum([len(t) + 1 for t in tails])
        cuts = last[np.searchsorted(ends, text_ends)]
        start = 0
        for i, head, end in zip(chosen, heads, cuts.tolist()):
            out[i] = np.concatenate((head, tokens[start:end]))
            start = end
        return out

"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A letter or digit and the ASCII punctuation after it are tokenized apart.
_JOINT = "([A-Za-z0-9À-ÖØ-öø-ɏ])([!-&(-/:-@\\[-`{-~])"
_KNOWN_WORDS = 400_000
_SLICE_BYTES = 4 << 20
_WORDS_AT_ONCE = 500


def slices(rows: pa.RecordBatch | pa.Array, texts: pa.Array) -> Iterator:
    """``rows`` in runs whose ``texts`` hold a few megabytes, or one text if longer."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
    cuts = np.flatnonzero(np.diff(sizes, prepend=-1))
    for a, b in itertools.pairwise([*cuts.tolist(), len(texts)]):
        yield rows.slice(a, b - a)


class WordTokenizer:
    """Encodes many texts, each distinct word once.

    Where the tokenizer drops white space and never merges across words, a
    text's ids are those of its words in turn, and the ids of a word seen
    before are looked up.  Other tokenizers, and texts that may hold a special
    token, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._by_word = ids("Cat12, dog's\n <x") == [i for w in ("cat12", ",", "dog's", "<", "x") for i in ids(w)]
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False) if self._by_word else np.ones(len(texts), bool)
        cuts = np.flatnonzero(np.diff(whole, prepend=~whole[:1]))
        parts = [self._whole(texts[a:b]) if whole[a] else self._words(texts[a:b])
                 for a, b in itertools.pairwise([*cuts.tolist(), len(texts)])]
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _JOINT, r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        distinct = [w.lower() if w.isascii() else w for w in coded.dictionary.to_pylist()]
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
        self._learn({w for w in distinct if w not in self._known})
        found = [self._known[w] for w in distinct]
        table = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        n = sizes[at]
        upto = np.concatenate(([0], np.cumsum(n)))
        ids = table[np.repeat(starts[at] - upto[:-1], n) + np.arange(upto[-1])]
        return ids, np.diff(upto[words.offsets.to_numpy() - words.offsets[0].as_py()])

    def _learn(self, words: set[str]) -> None:
        """Encode new words, those of letters alone many at a time: each ends in
        one token that can only end a word."""
        plain = sorted(w for w in words if w.isalpha())
        single = [w for w in words if not w.isalpha()]
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            some = plain[at:at + _WORDS_AT_ONCE]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                data, cuts = ids.tobytes(), (np.concatenate(([0], ends)) * 4).tolist()
                self._known.update(zip(some, (data[a:b] for a, b in itertools.pairwise(cuts))))
            else:
                single += some
        for at in range(0, len(single), _WORDS_AT_ONCE):
            some = single[at:at + _WORDS_AT_ONCE]
            for word, code in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._known[word] = np.array(code.ids, np.uint32).tobytes()

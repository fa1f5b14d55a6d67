"""Per-word work done once per distinct word inside a task.

Text repeats its words, so anything that depends on a single word (its token ids,
its score under a linear model) is worked out once, kept in flat NumPy arrays and
gathered for whole batches of documents.  Memory is bounded: the store is emptied
when it outgrows its limit and fills again with the words then in use.
"""

from __future__ import annotations

import gc
import os
import re
import string
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, islice, pairwise
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Runs in Python workers; the code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WORDS = 500_000
MAX_CHARS = 40_000_000
_SLICE_CHARS = 4_000_000
_SLICE_WORDS = 500_000
_SCORED_WORDS = 10_000
_CLOSING = '.,!?:;*#$%&)]}"'
_JOINED = 32
_MARKS = "[\u0300-\u036f]"  # may merge with an ASCII letter before them
_UNCUT = 0xFFFFFFFF


def slices(texts: Sequence[str], chars: int = _SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters; a longer text gets its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _ends_apart(last: str) -> bool:
    """Whether a word's last character stays a letter or digit, so that no accent split off from it joins what follows."""
    return last.isalnum() and (last.isascii() or unicodedata.normalize("NFC", last).lower().isalnum())


class WordNumbers:
    """Numbers words 0, 1, 2, ... in order of first appearance."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        # A counter, as the dictionary's own length would refer back to it and keep old words in memory.
        self._numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.chars = 0

    def __len__(self) -> int:
        return len(self._numbers)

    def __iter__(self) -> Iterator[str]:
        return iter(self._numbers)

    @property
    def full(self) -> bool:
        return len(self) > MAX_WORDS or self.chars > MAX_CHARS

    def number(self, words: Sequence[str]) -> tuple[np.ndarray, list[str]]:
        """The number of every word, and the words seen for the first time."""
        before = len(self)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self._numbers, before, None))
        self.chars += sum(map(len, new))
        return numbers, new


class TokenStore:
    """Token ids of strings, worked out once per string.

    When it is full, strings used only once since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        """``encode(strings)`` gives the number of ids of each string and all ids in a row."""
        self._encode = encode
        self._numbers = WordNumbers()
        self._size, self._start, self._uses = (np.empty(0, np.int64) for _ in range(3))
        self._ids = np.empty(0, np.uint32)

    def _add(self, size: np.ndarray, ids: np.ndarray) -> None:
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(size) - size])
        self._size = np.concatenate([self._size, size])
        self._uses = np.concatenate([self._uses, np.zeros(len(size), np.int64)])
        self._ids = np.concatenate([self._ids, ids])

    def _trim(self) -> None:
        often = np.flatnonzero(self._uses > 1)
        if 2 * len(often) > len(self._uses):  # too many: start anew
            often = often[:0]
        strings, size, ids, uses = list(self._numbers), self._size[often], self.ids(often), self._uses[often] // 2
        self.__init__(self._encode)
        self._numbers.number([strings[i] for i in often])
        self._add(size, ids)
        self._uses = uses

    def numbers(self, strings: Sequence[str], uses: np.ndarray | None = None) -> np.ndarray:
        """A number per string, valid until the next call; ``uses`` says how often each one occurs."""
        if self._numbers.full:
            self._trim()
        numbers, new = self._numbers.number(strings)
        if new:
            self._add(*self._encode(new))
        self._uses += np.bincount(numbers, uses, len(self._uses)).astype(np.int64)
        return numbers

    def size(self, numbers: np.ndarray) -> np.ndarray:
        return self._size[numbers]

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of all given strings in a row."""
        parts = [np.empty(0, np.uint32)]
        for at in range(0, len(numbers), _SLICE_WORDS):
            some = numbers[at : at + _SLICE_WORDS]
            size = self._size[some]
            shift = self._start[some] - (np.cumsum(size) - size)
            parts.append(self._ids[np.arange(int(size.sum())) + np.repeat(shift, size)])
        return np.concatenate(parts)


class TextEncoder:
    """Token ids of whole texts, equal to the tokenizer's own, from ids kept per word.

    Texts are cut only where the tokenizer itself always cuts: at white space if it drops
    that, else before a space that a visible character follows.  New words are cut
    further, at single line breaks and before closing punctuation, if the tokenizer does
    so.  If it lower-cases texts, words that differ only in the case of ASCII letters are
    one word.  A text with longer runs of white space or the string of an added token is
    encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._drops_space = not self._tokenizer.encode(" ", add_special_tokens=False).ids
        added = "|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        self._added = re.compile(added, re.IGNORECASE).search if added else lambda text: None
        self._parts = TokenStore(self._tokenize_words)
        self._words = TokenStore(self._from_parts)
        splits, normalizer = self._tokenizer.pre_tokenizer, self._tokenizer.normalizer
        self._cuts = bool(splits) and len(splits.pre_tokenize_str("a\nb")) == 2 + (not self._drops_space)
        self._cuts = self._cuts and all(len(splits.pre_tokenize_str(a + b)) == 2 for a in "a1" for b in _CLOSING)
        self._lowers = bool(normalizer) and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self._between = " \x01 " if self._drops_space else "\n"
        self._between_ids = self._tokenizer.encode(self._between, add_special_tokens=False).ids

    def _tokenize(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return size, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_tokenize`, but several words make one text, told apart by an id that stands between them."""
        if len(self._between_ids) != 1:
            return self._tokenize(words)
        groups = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        texts = [self._between.join([*group, ""]) for group in groups]
        sizes, parts = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        some = (texts[i : i + _JOINED] for i in range(0, len(texts), _JOINED))  # the tokenizer's results take much memory
        encoded = chain.from_iterable(self._tokenizer.encode_batch_fast(t, add_special_tokens=False) for t in some)
        for group, text, found in zip(groups, texts, encoded, strict=True):
            ids = np.array(found.ids, np.uint32)
            between = ids == self._between_ids[0]
            ends = np.flatnonzero(between)
            seen = text.split()[:: 1 + self._drops_space]
            if len(ends) == len(group) and seen == [w.removeprefix(" ") for w in group]:
                size, ids = np.diff(np.concatenate([[-1], ends])) - 1, ids[~between]
            else:  # white space or the mark itself within a word
                size, ids = self._tokenize(group)
            sizes.append(size)
            parts.append(ids)
        return np.concatenate(sizes), np.concatenate(parts)

    def _from_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words as :meth:`_split` gives them: a space belongs before each, unless it ends with one."""
        parts: list[str] = []
        first = []
        uncut = []
        keeps_space, cuts = not self._drops_space, self._cuts
        added = self._added if self._added("\n".join(words)) else None  # mostly no word has one
        for word in words:
            first.append(len(parts))
            if added and added(word) or keeps_space and (not word or word[0].isspace()):
                uncut.append(len(first) - 1)
            if word and "\n" not in word and word[-1] != " " and not (cuts and word[-1] in _CLOSING):
                parts.append(" " + word if keeps_space else word)
                continue
            lines = word.split("\n") if "\n" in word and self._cuts else [word]
            if len(lines) > 1 and (not all(lines) or any(x[0].isspace() or x[-1].isspace() for x in lines)):
                lines = [word]
            for i, line in enumerate(lines):
                if i:
                    parts.append("\n")
                elif not self._drops_space:
                    line = word[:-1] if word[-1:] == " " else " " + line
                stem = line.rstrip(_CLOSING) if self._cuts else line
                if stem != line and _ends_apart(stem[-1:]):
                    parts += stem, line[len(stem) :]
                else:
                    parts.append(line)
        numbers = self._parts.numbers(parts)
        size = self._parts.size(numbers)
        ends = np.concatenate([[0], np.cumsum(size)])[[*first, len(parts)]]
        ids = self._parts.ids(numbers)
        if uncut:  # one id that says so
            kept = [ids[a:b] for a, b in pairwise(ends.tolist())]
            for i in uncut:
                kept[i] = np.array([_UNCUT], np.uint32)
            return np.array([len(k) for k in kept]), np.concatenate(kept)
        return np.diff(ends), ids

    def encode(self, texts: Sequence[str] | pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
        texts = texts.fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE_CHARS, "right")))
            yield from self._encode_slice(texts.slice(at, upto - at))
            pa.default_memory_pool().release_unused()
            at = upto

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        plain = pc.if_else(pc.match_substring_regex(texts, _MARKS), texts, pc.ascii_lower(texts)) if self._lowers else texts
        split = pc.ascii_split_whitespace(plain) if self._drops_space else pc.split_pattern(plain, " ")
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        words = split.flatten().dictionary_encode()
        at = words.indices.to_numpy()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        begins = [] if self._drops_space else [f"{different[i]} " for i in at[first[:-1]]]
        uses = np.concatenate([np.bincount(at, minlength=len(different)), np.ones(len(begins), np.int64)])
        numbers = self._words.numbers([*different, *begins], uses)
        known, numbers = numbers, numbers[at]
        if begins:
            numbers[first[:-1]] = known[len(different) :]
        ids = self._words.ids(numbers)
        whole = set()
        before = np.concatenate([[0], np.cumsum(self._words.size(numbers))])[first]
        if (uncut := np.flatnonzero(ids == _UNCUT)).size:
            whole = set((np.searchsorted(before, uncut, "right") - 1).tolist())
        for i, (a, b) in enumerate(pairwise(before.tolist())):
            yield self._tokenize([texts[i].as_py()])[1] if i in whole else ids[a:b]

    def count(self, texts: Sequence[str] | pa.Array) -> np.ndarray:
        """How many ids each text has."""
        return np.fromiter(map(len, self.encode(texts)), np.int64, len(texts))


def _kept_encoders() -> dict[str, TextEncoder]:
    return sys.modules.setdefault("_vecclass_encoders", ModuleType("_vecclass_encoders")).__dict__.setdefault("by_file", {})


def worker_encoder(tokenizer_file: str) -> TextEncoder:
    """This Python worker's encoder: Spark reuses workers, so later tasks find the words of earlier ones.

    It is kept until a task of the worker needs another tokenizer or scores words.
    """
    kept = _kept_encoders()
    if tokenizer_file not in kept:
        kept.clear()
        kept[tokenizer_file] = TextEncoder(tokenizer_file)
    return kept[tokenizer_file]


class WordScores:
    """Score vectors that depend on a word alone, for all words of many texts."""

    def __init__(self, score, width: int) -> None:
        """``score(words)`` gives one row of ``width`` numbers per word of a list or an Arrow array."""
        if kept := _kept_encoders():  # a reused worker would hold both
            kept.clear()
            gc.collect()  # an encoder and its stores refer to each other
        self._score, self._width = score, width
        self._numbers = WordNumbers()
        self._scores = np.empty((0, width), np.float32)

    def _visible(self, texts: Sequence[str], echo: str) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words between white space, and all words' scores.

        A word said again at once counts as ``echo``.  Only this slice's words are held, and
        never as Python strings, so memory doesn't grow with the number of different words.
        """
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        words = split.flatten().dictionary_encode()
        at, different = words.indices.to_numpy(), words.dictionary
        again = np.concatenate([[False], at[1:] == at[:-1]])[: len(at)]
        again[edges[:-1][np.diff(edges) > 0]] = False
        seen = (pc.binary_length(different).to_numpy() > 0)[at]  # white space at either end gives an empty word
        different = pa.concat_arrays([different, pa.array([echo], different.type)])
        parts = [self._score(different[i : i + _SCORED_WORDS]) for i in range(0, len(different), _SCORED_WORDS)]
        scores = np.concatenate(parts).astype(np.float32)
        size = np.diff(np.concatenate([[0], np.cumsum(seen)])[edges])
        return size, scores[np.where(again, len(different) - 1, at)[seen]]

    def _listed(self, texts: Sequence[str], words: Callable[[str], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words, and all words' scores."""
        if self._numbers.full:
            self._numbers.clear()
            self._scores = self._scores[:0]
        found = [words(t) for t in texts]
        size = np.fromiter(map(len, found), np.int64, len(found))
        numbers, new = self._numbers.number(list(chain.from_iterable(found)))
        if new:
            self._scores = np.concatenate([self._scores, self._score(new).astype(np.float32)])
        return size, self._scores[numbers]

    def gather(self, texts: Sequence[str], words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slice by slice: the texts that have words, where each one's words start, and all words' scores.

        ``words(text)`` lists a text's words; a string instead means all visible words, and
        stands for one said again at once.
        """
        for a, b in slices(texts):
            size, scores = (self._visible if isinstance(words, str) else self._listed)(texts[a:b], words)
            some = np.flatnonzero(size)
            if len(some):
                yield a + some, (np.cumsum(size) - size)[some], scores

    def means(self, texts: Sequence[str], words) -> np.ndarray:
        """The mean score vector of each text; zeros for a text without words."""
        out = np.zeros((len(texts), self._width))
        for some, first, scores in self.gather(texts, words):
            size = np.diff(np.r_[first, len(scores)])
            out[some] = np.add.reduceat(scores, first, axis=0, dtype=np.float64) / size[:, None]
        return out

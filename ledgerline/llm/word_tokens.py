"""Tokenizing whole texts fast: each distinct word is encoded once per worker and looked up after.

The three public tokenizer families used here never merge characters across
the start of a white-space run, so a text's tokens are the tokens of its
words, each taken with the white space before it. Texts in which that does
not hold for sure (unusual white space beside ordinary white space, or the
word-start mark of a piece vocabulary inside the text) are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np

#: Words remembered per worker before the memory is cleared, and the longest word remembered.
MEMO_WORDS = 1_000_000
MEMO_CHARS = 48

#: How byte-level vocabularies of this family split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES_AND_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_SPACE_RUN = re.compile(r"[ \t-\r]{2}|[\t\x0b-\r\0]")
# Characters that only some libraries count as white space; the second form is such a one next to ordinary space.
_UNSURE = re.compile("[\x1c-\x1f]")
_UNSURE_RUN = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t-\r]")
_BLANKS_AND_WORD = re.compile(r" *[^ ]+| +")
_PLAIN_WORD = re.compile(r" ?\S+")
# Western European letters up to an unaccented one, then punctuation: every tokenizer splits such a word in these two.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*[A-Za-z])([!-/:-@\[-`{-~]*)")


def _vocabulary_bytes(spec: dict, first_merge: int) -> dict[str, bytes] | None:
    """Each entry of a byte-level BPE vocabulary as the bytes it stands for, or None if ids do not follow the merges."""
    model = spec["model"]
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if model["type"] != "BPE" or any(model["vocab"].get(m) != first_merge + i for i, m in enumerate(merges)):
        return None
    # printable bytes stand for themselves in the vocabulary, the others for characters from 256 on
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    suffix = model["end_of_word_suffix"] or ""
    return {w: bytes(byte[c] for c in w.removesuffix(suffix)) for w in model["vocab"] if w not in special}


def _same_ranks(spec: dict):
    """A tiktoken encoder with the vocabulary of a byte-level BPE tokenizer, or None if that would not be the same.

    It is the same if ids follow the order of merges and the text is split by
    the usual byte-level pattern, without a normalizer.
    """
    import tiktoken

    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
        return None
    if (stands_for := _vocabulary_bytes(spec, 256)) is None:
        return None
    ranks = {raw: spec["model"]["vocab"][w] for w, raw in stands_for.items()}
    return tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _lower_case_ranks(spec: dict):
    """A tiktoken encoder for single words of a lower-case BPE vocabulary with word ends, or None if it has no such.

    Capitals are free in such a vocabulary, so one marks the end of a word:
    "the" is encoded as "thE", and the entry "he</w>" is known as "hE".
    """
    import tiktoken

    suffix = spec["model"].get("end_of_word_suffix")
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    if not suffix or {"type": "Lowercase"} not in steps or (stands_for := _vocabulary_bytes(spec, 512)) is None:
        return None
    ranks = {}
    for word, raw in stands_for.items():
        if word.endswith(suffix):
            if raw[-1:].isalpha() and raw == raw.lower():
                ranks[raw[:-1] + raw[-1:].upper()] = spec["model"]["vocab"][word]
        elif raw == raw.lower():
            ranks[raw] = spec["model"]["vocab"][word]
    return tiktoken.Encoding("lower-case words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode_joined(encoder, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words in one call, and the number of ids of each.

    Line ends keep the words apart: these split off as tokens of their own,
    since no word is empty or has white space but for one blank before it.
    """
    ids = encoder.encode_to_numpy("\n".join([*words, ""]))
    ends = np.flatnonzero(ids == encoder.encode_single_token("\n"))
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _stretches(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``pool``, one after another."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class WordTokens:
    """Token ids of texts by a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece).

    Gives exactly the ids of encoding each text whole without begin, end or
    other added tokens. A word's ids are kept in one pool, so memory is bounded
    by ``MEMO_WORDS`` words whatever the corpus.
    """

    def __init__(self, path: str):
        self.pieces = path.endswith(".model")
        if self.pieces:
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.fast = self.lower = None
            vocabulary = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
            # "a  b" must keep both blanks, and no piece may run on into the next word
            self.by_word = not any("▁" in p.lstrip("▁") for p in vocabulary) and len(
                self.model.encode("a  b")
            ) > len(self.model.encode("a b"))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_file(path)
            self.model.no_truncation()
            self.model.no_padding()
            self.by_word = True
            # a tokenizer that drops white space gives a word the same ids with and without it
            drops = self.model.encode(" a", add_special_tokens=False).ids == self.model.encode(
                "a", add_special_tokens=False
            ).ids
            self.split = self._bare_words if drops else self._spaced_words
            spec = json.loads(self.model.to_str())
            self.fast = None if drops else _same_ranks(spec)
            self.lower = _lower_case_ranks(spec) if drops else None
            self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.pieces:
            return self.model.encode(texts, num_threads=1)
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words not met before, in the order encoded, all their ids, and the number of ids of each.

        The same as ``_encode``, faster for byte-level vocabularies.
        """
        done, others = [], words
        ids, lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self.fast is not None:
            easy = [bool(_PLAIN_WORD.fullmatch(w)) and not any(s in w for s in self.special) for w in words]
            done, others = list(compress(words, easy)), [w for w, e in zip(words, easy) if not e]
            ids, lengths = _encode_joined(self.fast, done)
        elif self.lower is not None:
            split = list(map(_LETTERS_AND_MARKS.fullmatch, words))
            done, others = list(compress(words, split)), [w for w, s in zip(words, split) if not s]
            ids, lengths = self._encode_lower([s.groups() for s in split if s])
        rest = self._encode(others)
        return (
            [*done, *others],
            np.concatenate([ids, np.fromiter(chain.from_iterable(rest), np.uint32)]),
            np.concatenate([lengths, np.fromiter(map(len, rest), np.int64, len(rest))]),
        )

    def _encode_lower(self, words: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their numbers for (letters, punctuation) by a lower-case vocabulary; each punctuation is encoded once."""
        ids, lengths = _encode_joined(self.lower, [w[:-1].lower() + w[-1].upper() for w, _ in words])
        number: dict[str, int] = {}
        marks = np.array([number.setdefault(m, len(number)) for _, m in words], np.int64)
        known = self._encode(list(number))
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        pool = np.concatenate([ids, np.fromiter(chain.from_iterable(known), np.uint32)])
        # every word is two stretches of the pool: its letters and its punctuation
        starts = np.stack([np.cumsum(lengths) - lengths, len(ids) + (np.cumsum(sizes) - sizes)[marks]], 1)
        both = np.stack([lengths, sizes[marks]], 1)
        return _stretches(pool, starts.ravel(), both.ravel()), both.sum(1)

    @staticmethod
    def _bare_words(text: str) -> list[str] | None:
        return None if _UNSURE.search(text) else text.split()

    @staticmethod
    def _spaced_words(text: str) -> list[str] | None:
        if _UNSURE_RUN.search(text):
            return None
        if _SPACE_RUN.search(text):
            return _SPACES_AND_WORD.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")  # the same, much faster

    def _split(self, text: str) -> list[str] | None:
        """The text's words as memo keys, or None if it must be encoded whole."""
        if not self.by_word:
            return None
        if not self.pieces:
            return self.split(text)
        # the library puts one blank before every text it encodes, so each later word gives up one of its own
        if "▁" in text or text.endswith(" "):
            return None
        first, *rest = _BLANKS_AND_WORD.findall(text) or [""]
        return [first, *[w[1:] for w in rest]]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another (uint32), and the number of ids of each text."""
        parts: list[str] = []
        ends = np.zeros(len(texts), np.int64)
        whole: dict[str, None] = {}
        for i, text in enumerate(texts):
            words = self._split(text)
            if words is None:
                parts.append(text)
                whole[text] = None
            else:
                parts.extend(words)
            ends[i] = len(parts)
        if len(self.codes) > MEMO_WORDS:
            self._forget()
        found = list(map(self.codes.get, parts))
        missing = list({p for p, code in zip(parts, found) if code is None}) if None in found else []
        passing = [p for p in missing if len(p) > MEMO_CHARS or p in whole]
        if missing:
            missing, new, lengths = self._encode_new(missing)
            self.codes.update(zip(missing, range(len(self.lengths), len(self.lengths) + len(missing))))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, new])
            found = [self.codes[p] if code is None else code for p, code in zip(parts, found)]
        codes = np.array(found, np.int64)
        for p in passing:
            del self.codes[p]
        lengths = self.lengths[codes]
        ahead = np.concatenate([[0], np.cumsum(lengths)])
        ids = _stretches(self.pool, self.starts[codes], lengths)
        if sum(map(len, passing)) > 1_000_000:
            self._forget()
        upto = ahead[ends]
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a worker process; it outlives a task, and so does what it remembers."""
    return WordTokens(path)


def text_blocks(texts: Sequence[str], most_chars: int = 2_000_000) -> list[slice]:
    """Slices of ``texts`` of about ``most_chars`` characters each, to bound what is in memory at once."""
    blocks, start, chars = [], 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= most_chars:
            blocks.append(slice(start, i + 1))
            start, chars = i + 1, 0
    if start < len(texts):
        blocks.append(slice(start, len(texts)))
    return blocks

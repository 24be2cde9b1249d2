"""Token ids of many texts at once, with a word-level vocabulary file.

The vocabulary drops white space and splits letters from other signs before it
merges, so the ids of a text are the ids of its parts in a row. Each distinct
part is tokenised once and looked up from then on.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np

from hotgrid.llm.words import chunks, lower_ascii, text_buffers, word_bounds, word_hashes

# Distinct parts that are remembered; at this number the memory starts anew.
REMEMBERED_PARTS = 300_000

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a"): ord("z") + 1] = True
# Signs that always start a new part after a letter. Not the apostrophe, which
# joins endings such as "'s", nor "<" and "|", which mark special tokens.
_CUTS = np.zeros(256, bool)
_CUTS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in "'<|"]] = True


def _byte_signs() -> dict[int, str]:
    """The sign that byte-level vocabularies write for each byte: printable
    Latin-1 bytes as they are, the others as the signs from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_SIGN = _byte_signs()


def worker_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file; what it has learnt serves later tasks too.

    Functions reach the workers by value and lose their globals after each
    task, so the tokenizer is kept in a module registered for the purpose.
    """
    kept = sys.modules.setdefault("hotgrid_worker_tokenizers", ModuleType("hotgrid_worker_tokenizers"))
    if path not in vars(kept):
        setattr(kept, path, WordTokenizer(path))
    return getattr(kept, path)


class WordTokenizer:
    """Encodes Arrow string arrays with a ``tokenizers`` file that drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._starts = array("I"), array("q", [0])

    def _learn(self, parts: list[tuple[int, bytes]]) -> None:
        """Remembers the ids of new parts."""
        model = self._tokenizer.model
        for key, part in parts:
            text = part.decode("utf-8", "replace")
            if text.isalpha() and (text.isascii() or unicodedata.is_normalized("NFC", text)
                                   and not {"\u0130", "\u03a3"} & {*text}):
                # Letters alone need no splitting; lower case and the merges decide.
                signs = text.lower().encode().decode("latin-1").translate(_SIGN)
                self._ids.extend([t.id for t in model.tokenize(signs)])
            else:
                self._ids.extend(self._tokenizer.encode(text, add_special_tokens=False).ids)
            self._known[key] = len(self._starts) - 1
            self._starts.append(len(self._ids))

    def encode(self, texts) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit numbers."""
        import pandas as pd

        data, offsets = text_buffers(texts)
        for first, last in chunks(offsets):
            part = data[offsets[first]: offsets[last]]
            # Special tokens are written in a fixed case; all else is lowered anyway.
            part = part if b"<|" in part.tobytes() else lower_ascii(part)
            starts, ends, _ = word_bounds(part, offsets[first: last + 1] - offsets[first])
            inner = np.flatnonzero(_IS_LETTER[part[:-1]] & _CUTS[part[1:]]) + 1
            inner = inner[~np.isin(inner, offsets[first:last] - offsets[first])]
            starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
            codes, distinct = pd.factorize(word_hashes(part, starts, ends))
            if len(self._known) > REMEMBERED_PARTS:
                self._forget()
            keys = distinct.tolist()
            at = np.zeros(len(keys), np.int64)
            sample = np.zeros(len(keys), np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            new = [i for i, key in enumerate(keys) if key not in self._known]
            raw = part.tobytes()
            self._learn([(keys[i], raw[starts[sample[i]]: ends[sample[i]]]) for i in new])
            known = self._known
            at[:] = [known[key] for key in keys]
            ids, lengths, part_ends = self._gather(at[codes])
            text_at = np.concatenate([[0], part_ends])[np.searchsorted(starts, offsets[first: last + 1] - offsets[first])]
            for a, b in zip(text_at[:-1].tolist(), text_at[1:].tolist()):
                yield ids[a:b]

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the parts in a row, their numbers, and where each part ends."""
        bounds = np.frombuffer(self._starts, np.int64)
        begins = bounds[at]
        lengths = bounds[at + 1] - begins
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        index = np.repeat(begins - (ends - lengths), lengths) + np.arange(total)
        ids = np.frombuffer(self._ids, np.uint32)[index] if total else np.zeros(0, np.uint32)
        return ids, lengths, ends

"""Fast, exact use of tokenizer files over large corpora.

The tokenizers of this module never merge across the borders of a *unit*
(roughly a word with the space before it), so a text's ids are those of its
units, one after the other. The ``tokenizers`` library encodes every distinct
unit once per worker; repeated units are looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import compress
from operator import not_

import numpy as np
from tokenizers import Tokenizer

#: Units of byte-level tokenizers: a word with its own space, or white space up to that.
BYTE_LEVEL_UNITS = r" ?\S+|\s+(?!\S)|\s"
#: Units of tokenizers that drop white space.
WORD_UNITS = r"\S+"
#: Python counts these controls as white space, the tokenizers do not; texts with them are encoded whole.
CONTROLS = re.compile("[\x1c-\x1f]")
#: A mark after a letter is always encoded apart from the word.
MARKS = frozenset(".,;:!?")
#: Longer units are encoded but not remembered.
LONGEST_KEPT = 40


class Memory:
    """Remembers the values of recently used keys: those of the current
    generation and of the one before. A generation ends at ``size`` keys."""

    def __init__(self, size: int):
        self.size = size
        self.young: dict = {}
        self.old: dict = {}

    def recall(self, key):
        """The value of a key that is not in the current generation, or None."""
        value = self.old.get(key)
        if value is not None:
            self.young[key] = value
        return value

    def keep(self, values: dict) -> None:
        if len(self.young) >= self.size:
            self.old, self.young = self.young, {}
        self.young.update(values)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class UnitEncoder:
    """Encodes texts with a ``tokenizers`` file as the library does when it adds
    no special tokens. Texts that name one themselves are encoded whole.

    ``units`` is the pattern of the text's independent units; the latest
    ``remembered`` of them are kept, or up to twice as many.
    """

    _made: dict[tuple, UnitEncoder] = {}

    def __init__(self, path: str, units: str, remembered: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.named = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = re.compile(units).findall
        self.memory = Memory(remembered)
        self.model = self.tokenizer.model
        normal = self.tokenizer.normalizer.normalize_str(" Aa") if self.tokenizer.normalizer else " Aa"
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]
        #: How the tokenizer shows its model a space, and whether it lowers capitals.
        self.space, self.lowers = shown[:-2], shown[-2:] == "aa"

    @classmethod
    def shared(cls, path: str, units: str) -> UnitEncoder:
        """The encoder of this process for a file, made at its first use."""
        if (path, units) not in cls._made:
            cls._made[path, units] = cls(path, units)
        return cls._made[path, units]

    def library_ids(self, texts: list[str]) -> list[bytes]:
        """The library's ids of each text, packed as 32-bit integers."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, unit: str) -> bytes | None:
        """The ids of a unit of ASCII letters, straight from the tokenizer's
        model, which spares most of the library's work; None for other units."""
        word = unit.removeprefix(" ")
        if not (word.isascii() and word.isalpha()):
            return None
        shown = word.lower() if self.lowers else word
        return array("I", [t.id for t in self.model.tokenize(shown if word is unit else self.space + shown)]).tobytes()

    def learn(self, units: set[str]) -> dict[str, bytes]:
        """Ids of units that the current generation does not hold. Of a word
        with a mark after it, both are looked up or encoded on their own."""
        recall, parts = self.memory.recall, {}
        for unit in units:
            if len(unit) > 1 and unit[-1] in MARKS and unit[-2].isalpha():
                parts[unit] = unit[:-1], unit[-1]
        wanted = (units - parts.keys()).union(*parts.values())
        found = {u: self.memory.young.get(u) or recall(u) for u in wanted}
        new = [u for u, ids in found.items() if ids is None]
        found.update((u, self.word_ids(u)) for u in new)
        other = [u for u in new if found[u] is None]
        found.update(zip(other, self.library_ids(other)))
        found.update((unit, found[word] + found[mark]) for unit, (word, mark) in parts.items())
        self.memory.keep({u: found[u] for u in [*new, *parts] if len(u) <= LONGEST_KEPT})
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if CONTROLS.search(text) or any(name in text for name in self.named):
            return np.frombuffer(self.library_ids([text])[0], np.uint32)
        units = self.split(text)
        found = list(map(self.memory.young.get, units))
        if None in found:
            new = self.learn(set(compress(units, map(not_, found))))
            found = [ids or new[u] for u, ids in zip(units, found)]
        return np.frombuffer(b"".join(found), np.uint32)

"""Token ids of whole texts, with every distinct word encoded once.

Byte-pair encoding never merges across the white space between two words, so
a text's ids are its pieces' ids in a row. Most pieces repeat: each process
remembers the ids of the first ones it meets, up to a bound, and encodes only
the others.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a process remembers, about 200 bytes each.
REMEMBERED = 700_000
#: Words of letters that are encoded as one text.
TOGETHER = 500
#: Unicode white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space as byte-level encoding splits it.
SPACED = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")

#: Marks that often follow a word. Not the apostrophe, which may belong to it.
MARKS = ".,;:!?#$%&*|)"


class Encoder:
    """Encodes texts with a tokenizer file. keeps_blanks says whether white
    space has tokens of its own, as in byte-level vocabularies, or is dropped."""

    def __init__(self, path: str, keeps_blanks: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        self.keeps_blanks = keeps_blanks
        self.known: dict[str, bytes] = {"": b""}
        #: Whether a token ends a word or, where white space has tokens, begins with a space.
        self.at_edge = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.at_edge[k] = token[0] == "Ġ" if keeps_blanks else token.endswith("</w>")

    def pieces(self, text: str) -> list[str]:
        if self.keeps_blanks:
            return SPACED.findall(text)
        # These vocabularies ignore case; A-Z in lower case make fewer different pieces.
        plain = text.encode("utf-8", "replace").lower().decode()
        return plain.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def ids_of(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each piece. Words of letters alone are encoded many at a
        time, which is faster, and told apart by the tokens that end or begin a word."""
        plain = [w for w in words if (w[1:] if self.keeps_blanks and w[0] == " " else w).isalpha()
                 and (w[0] == " ") == self.keeps_blanks]
        groups = [plain[k:k + TOGETHER] for k in range(0, len(plain), TOGETHER)]
        found: dict[str, bytes] = {}
        joined = ["".join(g) if self.keeps_blanks else " ".join(g) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch(joined, add_special_tokens=False)):
            ids = np.array(e.ids, dtype="<u4")
            edges = np.flatnonzero(self.at_edge[ids])
            if len(edges) == len(group):  # else a letter that the tokenizer doesn't take for one
                starts = edges if self.keeps_blanks else np.concatenate([[0], edges[:-1] + 1])
                cuts, data = [*(4 * starts).tolist(), 4 * len(ids)], ids.tobytes()
                found.update((w, data[i:j]) for w, i, j in zip(group, cuts, cuts[1:]))
        rest = [w for w in words if w not in found]
        found.update((w, array("I", e.ids).tobytes())
                     for w, e in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)))
        return found

    def learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of pieces that aren't remembered. Marks after a letter always
        have tokens of their own, so what is before them is encoded by itself."""
        parts = {}
        for piece in new:
            stem = piece.rstrip(MARKS)
            if stem != piece and stem[-1:].isalpha():
                parts[piece] = stem, piece[len(stem):]
        wanted = new.difference(parts).union(*parts.values())
        ids = self.ids_of([p for p in wanted if p not in self.known])
        for piece, both in parts.items():
            ids[piece] = b"".join(ids[p] if p in ids else self.known[p] for p in both)
        if len(self.known) < REMEMBERED:
            self.known.update(ids)
        return ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none
        for null. What is new in any of the texts is encoded at once."""
        split = [self.pieces(text or "") for text in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        gaps = [k for k, ids in enumerate(found) if None in ids]
        fresh = self.learn({p for k in gaps for p, x in zip(split[k], found[k]) if x is None}) if gaps else {}
        for k in gaps:
            found[k] = [fresh[p] if x is None else x for p, x in zip(split[k], found[k])]
        return [b"".join(ids) for ids in found]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


@cache
def encoder(path: str, keeps_blanks: bool) -> Encoder:
    """One encoder for each file and process."""
    return Encoder(path, keeps_blanks)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Token ids of whole texts by a tokenizer file, encoded in Spark tasks."""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode White_Space
# Texts are cut before spaces. No tokenizer that splits texts at white space joins
# ids across such a cut, unless the space lies inside a longer run of white space;
# texts with such runs are cut before the runs only.
_INSIDE = re.compile(f"[{_SPACE}] [{_SPACE}]")
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])")
# Nor does one that splits between letters, punctuation and line feeds join ids across those.
# The letters here are Latin ones that stay letters when a text is normalised.
_LATIN = "[A-Za-zÀ-ÖØ-öø-įı-ʯ]+"
_PARTS = re.compile(rf"({_LATIN})([!-/:-@\[-`{{-~]+)(?:(\n)({_LATIN}))?")
#: Characters of a text that are taken apart at once.
_SPAN = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Spelling(dict):
    """What a tokenizer's model reads for each letter, by ``str.translate``; a line feed for letters that it takes apart."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self[code] = "\n" if len(parts) > 1 else "".join(parts)
        return self[code]


class _Known(dict):
    """Ids of the pieces seen after ``lead``; those of a new piece are found when it is looked up."""

    def __init__(self, encoder: Encoder, lead: str):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.new(self.lead, piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Encoder:
    """Ids of texts, remembering the ids of the pieces seen before.

    Pieces repeat, so most are looked up and only new ones go to the tokenizer.
    Beyond ``capacity`` remembered pieces (about 200 bytes each) it forgets some.
    """

    def __init__(self, path: str, capacity: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        #: Texts of the tokenizer's special tokens, which stand for their ids wherever they occur.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.capacity = capacity
        #: By what stands before the pieces: nothing or a space.
        self.known = {lead: _Known(self, lead) for lead in ("", " ")}
        self.model = self.tokenizer.model
        self.spelling = _Spelling(self.tokenizer)
        splits = self.tokenizer.pre_tokenizer is not None
        self.before = {"": "", " ": " ".translate(self.spelling) if splits else " "}
        # Whether words of letters go to the model whole, as these do; else every piece takes the whole way.
        self.direct = splits and all(
            self._word(lead, w) == self._whole(lead + w) for lead in self.known for w in ("Straße", "ÉCLAIR", "qzxvother", "Σας"))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, lead: str, word: str) -> bytes:
        spelt = word.translate(self.spelling)
        if "\n" in spelt:
            return self._whole(lead + word)
        return array("I", [t.id for t in self.model.tokenize(self.before[lead] + spelt)]).tobytes()

    def new(self, lead: str, piece: str) -> bytes:
        """The ids of a piece that isn't known yet."""
        # Letters up to Cyrillic never join with their neighbours when a text is normalised.
        if self.direct and piece.isalpha() and (piece.isascii() or max(piece) < "\u0500"):
            return self._word(lead, piece)
        cut = _PARTS.fullmatch(piece)
        if not cut:
            return self._whole(lead + piece)
        word, *rest = cut.groups()
        return self.known[lead][word] + b"".join([self.known[""][part] for part in rest if part])

    def _size(self) -> int:
        return sum(map(len, self.known.values()))

    def _forget(self) -> None:
        """Keep the words only, which recur more than words with punctuation; nothing when words alone fill the room."""
        for known in self.known.values():
            words = {piece: ids for piece, ids in known.items() if piece.isalpha()}
            known.clear()
            known.update(words)
        if self._size() > self.capacity * 3 // 4:
            for known in self.known.values():
                known.clear()

    def _join(self, lead: str, pieces: list[str]) -> bytes:
        if self._size() > self.capacity:
            self._forget()
        return b"".join(map(self.known[lead].__getitem__, pieces))

    def _encode(self, text: str) -> bytes:
        if _INSIDE.search(text):
            return self._join("", _PIECES.findall(text))
        first, *rest = text.split(" ")
        return self._join("", [first]) + self._join(" ", rest)

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null."""
        text = text or ""
        if any(token in text for token in self.special):
            return self._whole(text)
        if len(text) <= _SPAN:
            return self._encode(text)
        out, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + _SPAN)
            end = cut.start() if cut else len(text)
            out.append(self._encode(text[at:end]))
            at = end
        return b"".join(out)


@functools.cache
def encoder(path: str, capacity: int = 400_000) -> Encoder:
    """One encoder per Python process, file and capacity."""
    return Encoder(path, capacity)

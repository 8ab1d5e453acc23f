"""Vocabularies of merge-type SentencePiece models, read through the sentencepiece library.

Such a model joins adjacent symbols, best score first, as long as the joined
text is in its vocabulary. Two neighbouring characters that no piece holds side
by side are therefore never joined, so a text may be cut between them and each
part handled, and remembered, on its own.
"""

from __future__ import annotations

import os

SPACE = "▁"


def model_bytes(path: str) -> bytes:
    """The model file, to be sent to the tasks; vocabularies are some hundred kilobytes."""
    with open(path, "rb") as file:
        return file.read()


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """A model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """Pieces of a merge-type model with byte fallback: their ids and scores, and where texts may be cut."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        if len(self.byte_ids) != 256 or any(library.is_unused(i) for i in plain):
            raise ValueError("the model must have byte fallback and no unused pieces")
        if library.normalize("a  Åﬁ\t ") != f"{SPACE}a{SPACE}{SPACE}Åﬁ\t{SPACE}":
            raise ValueError("the model must keep texts as they are, but for a space put before them")
        if not {character for piece in self.ids for character in piece} <= self.ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.neighbours = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.spaces_start_words = not any(pair[1] == SPACE != pair[0] for pair in self.neighbours)

    def words(self, text: str) -> list[str]:
        """The text in parts between which nothing is joined; a space mark is to be put before each.

        Further spaces before a word stay in it as marks; spaces at the end are a part of their own.
        """
        if not self.spaces_start_words:
            return [text.replace(" ", SPACE)] if text else []
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        if not text:
            return []
        out, spaces = [], 0
        for part in parts:
            if part:
                out.append(SPACE * spaces + part)
                spaces = 0
            else:
                spaces += 1
        return out + [SPACE * (spaces - 1)] * bool(spaces)

    def parts(self, word: str) -> list[str]:
        """Cut a word wherever no piece holds the two characters side by side."""
        neighbours, begin, out = self.neighbours, 0, []
        for k in range(1, len(word)):
            if word[k - 1 : k + 1] not in neighbours:
                out.append(word[begin:k])
                begin = k
        out.append(word[begin:])
        return out

"""Byte-pair encoding of whole documents by forced-boundary splitting.

Two neighbouring bytes that stand side by side in no vocabulary token can never be merged,
so a cut between them is certain. White space occurs in no token of such a vocabulary, and
its word pattern sets further cuts. Each distinct fragment between these is cut again at every
byte pair that no token holds, the pieces are encoded on their own, and the token ids are put
together again."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from quarry.llm.codepoints import chunks
from quarry.sources.tables import input_table

VOCABULARY = "word_bpe_49k.json"
CACHED_FRAGMENTS = 150_000  # per Python worker, and as many again from before
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that vocabularies write as themselves


@cache
def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary."""
    hidden = {byte: chr(256 + at) for at, byte in enumerate(sorted(set(range(256)).difference(VISIBLE)))}
    return "".join(hidden.get(byte, chr(byte)) for byte in range(256))


def unknown_characters(texts: list[str]) -> set[str]:
    """Characters of the texts that Python's Unicode tables don't know; a tokenizer's may."""
    return {c for c in set().union(*texts) if unicodedata.category(c) == "Cn"}


class FragmentEncoder:
    """Encodes as the tokenizer of ``definition`` (its JSON) does without adding special
    tokens. For BPE vocabularies with word-end marks that drop white space."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern, self.splitter = regex.compile(words), Split(Regex(words), "removed", invert=True)
        plain = spec | {"added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "truncation": None, "padding": None}
        self.ends = Tokenizer.from_str(json.dumps(plain))
        self.starts = Tokenizer.from_str(json.dumps(plain | {"model": spec["model"] | {"end_of_word_suffix": None}}))
        byte_of = {ord(letter): byte for byte, letter in enumerate(byte_letters())}
        self.joined = np.zeros((256, 256), bool)  # byte pairs that some token holds
        held = {pair for name in vocabulary for pair in zip(name.removesuffix(mark), name.removesuffix(mark)[1:])}
        self.joined[tuple(np.array([[byte_of.get(ord(letter), 0) for letter in pair] for pair in held]).T)] = True
        self.names = {token: name for name, token in vocabulary.items()}
        self.last = np.zeros(max(self.names) + 1, bool)
        self.last[[token for name, token in vocabulary.items() if name.endswith(mark)]] = True
        self.width = np.zeros(len(self.last), int)
        self.width[list(self.names)] = [len(name) for name in self.names.values()]
        self.special = {token["content"]: (np.int32(token["id"]).tobytes(), token["content"]) for token in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters()) if byte != 0x20}
        self.known = dict(self.special)
        self.older: dict[str, tuple[bytes, str]] = {}

    def split(self, text: str, by_tokenizer: bool = False) -> list[str]:
        """Fragments of a text in order, special tokens among them. The tokenizer's own rules
        are slower; only characters that Python doesn't know need them."""
        found: list[str] = []
        for part in self.special_pattern.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append(part)
            elif by_tokenizer:
                found += [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
            else:
                # the tokenizer lower-cases a sigma without regard to its place; all else is as in Python
                plain = unicodedata.normalize("NFC", part).lower() if "Σ" not in part else self.normalizer.normalize_str(part)
                found += self.pattern.findall(plain)
        return found

    def pieces(self, fragments: list[str]) -> tuple[str, str, np.ndarray]:
        """The fragments cut where no token can reach across, written in the vocabulary's
        letters: the last piece of each, all earlier pieces, and the letters these have in
        each fragment. Blanks part the pieces."""
        data = np.frombuffer(" ".join(fragments).encode(), np.uint8)
        blank = data == 0x20
        cuts = np.flatnonzero(~(self.joined[data[:-1], data[1:]] | blank[:-1] | blank[1:])) + 1
        pieces = np.insert(data, cuts, 0x20).tobytes().decode("latin-1").translate(self.letters).split(" ")
        early = np.append(np.argsort(np.concatenate((cuts, np.flatnonzero(blank)))) < len(cuts), False)
        fragment = np.cumsum(~early) - ~early
        letters = np.bincount(fragment[early], np.fromiter(map(len, pieces), int)[early], len(fragments)).astype(int)
        return " ".join(compress(pieces, ~early)), " ".join(compress(pieces, early)), letters

    def learn(self, fragments: list[str]) -> None:
        """Encode new fragments, the last pieces of all in one call and the earlier ones in
        another. A word-end mark ends each last piece; the others are told apart by length."""
        last, early, letters = self.pieces(fragments)
        encoded = [np.array(t.encode(part, add_special_tokens=False).ids, np.int32) for t, part in ((self.ends, last), (self.starts, early))]
        names, packed = [[self.names[token] for token in ids.tolist()] for ids in encoded], [ids.tobytes() for ids in encoded]
        stops = np.flatnonzero(self.last[encoded[0]]) + 1
        early_stops = np.searchsorted(np.cumsum(self.width[encoded[1]]), np.cumsum(letters), "right")
        start = early_start = 0
        for fragment, stop, early_stop in zip(fragments, stops.tolist(), early_stops.tolist()):
            ids = packed[1][4 * early_start : 4 * early_stop] + packed[0][4 * start : 4 * stop]
            self.known[fragment] = ids, " ".join(names[1][early_start:early_stop] + names[0][start:stop])
            start, early_start = stop, early_stop

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its token ids, as 32-bit integers, and the text they decode to.

        New fragments of all texts are encoded together. A full cache is set aside and a new
        one begun; fragments still in use move over."""
        odd = unknown_characters(texts)
        split = [self.split(text, bool(odd) and not odd.isdisjoint(text)) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_FRAGMENTS:
            self.older, self.known = self.known, dict(self.special)
            new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((fragment, self.older[fragment]) for fragment in again)
        if len(new) > len(again):
            self.learn(list(new - again))
        encoded = []
        for fragments in split:
            pairs = [self.known[fragment] for fragment in fragments]
            encoded.append((b"".join([ids for ids, _ in pairs]), " ".join([name for _, name in pairs])))
        return encoded


def encode_batches(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(definition)
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                encoded = encoder.encode(texts)
                offsets = np.cumsum([0, *(len(ids) // 4 for ids, _ in encoded)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join([ids for ids, _ in encoded]), np.int32))
                tokens = pa.ListArray.from_arrays(pa.array(offsets), values)
                columns = [batch.column(0)[done : done + len(texts)], tokens, pa.array([text for _, text in encoded], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "tokens", "decoded"])
                done += len(texts)

    return run


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None
) -> DataFrame:
    """One row per document: its id, ``tokens`` (ids in text order) and ``decoded`` (the
    text that they decode to).

    Each row stands for itself, repeated rows and null ids included; a null or empty text
    has no tokens and decodes to an empty text. ``tokenizer_file`` defaults to the word
    vocabulary in the folder that TOKENIZER_DIR names; executors get its content."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, decoded string"
    return rows.mapInArrow(encode_batches(definition), schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    encoded = encode_documents(input_table(spark, root, "documents"))
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

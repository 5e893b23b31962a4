"""Secrets in texts: fixed patterns, and formats learned from the credentials that those find.

Passwords and tokens next to a keyword, access keys and long hexadecimal
strings are found by patterns. They then serve as labelled examples. For each
kind a probabilistic automaton is inferred: the examples form a prefix tree of
character classes, and states whose continuations don't differ significantly
are merged. A token that stands alone in a text is a secret too if one of these
automata accepts it and explains it far better than an automaton of ordinary
tokens does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.words import Words, chunks, documents, text_bytes
from vigil.session import ship_package

KINDS = ["assign", "access", "hex"]
ORDINARY = "ordinary"
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
MIN_VALUE = 8

#: Distinct examples per kind from which a format is learned, and the longest example used.
EXAMPLES = 2000
EXAMPLE_LENGTH = 200
#: How much likelier a credential format must make a token than the ordinary one: one token in a million is a secret.
MIN_LOG_ODDS = math.log(1e6)
#: The chance that one comparison keeps two states apart although their continuations follow the same law.
#: It is small, as every state is compared many times.
ALPHA = 0.001

_BYTES = np.arange(256)
#: Bytes of tokens that may be credentials.
VALUE_BYTES = np.isin(_BYTES, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-", np.uint8))
#: Tokens that stand alone end at "=", which more often assigns than pads; other signs may surround them.
TOKEN_BYTES = VALUE_BYTES & (_BYTES != ord("="))
AROUND = b".=-"
#: Character classes: digits, hexadecimal and other letters by case, and each sign on its own.
CLASSES = b"0afAF+/_.=-"
END = len(CLASSES)


def _classes() -> np.ndarray:
    table = np.full(256, -1, np.int8)
    for of, members in enumerate([range(48, 58), range(97, 103), range(103, 123), range(65, 71), range(71, 91)]):
        table[members] = of
    for sign in b"+/_.=-":
        table[sign] = CLASSES.index(sign)
    return table


_CLASS_OF = _classes()


def base_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """Pattern matches in a text as ``(start, kind, end, start of the value)``, in bytes, by start and kind."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(found)


@dataclass
class Automaton:
    """Per state and class, the next state (-1: none) and the log-probability; class ``END`` ends the token."""
    next: np.ndarray
    logp: np.ndarray


def infer_automaton(examples: list[bytes], alpha: float = ALPHA) -> Automaton:
    """Merge compatible states of the examples' prefix tree, from its root outwards."""
    follow: list[dict[int, int]] = [{}]
    counts: list[list[int]] = [[0] * (END + 1)]
    for example in examples:
        state = 0
        for c in _CLASS_OF[np.frombuffer(example, np.uint8)].tolist():
            counts[state][c] += 1
            if c not in follow[state]:
                follow[state][c] = len(follow)
                follow.append({})
                counts.append([0] * (END + 1))
            state = follow[state][c]
        counts[state][END] += 1
    spread = math.sqrt(0.5 * math.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(counts[a]), sum(counts[b])
            bound = spread * (n ** -0.5 + m ** -0.5)
            if any(abs(x / n - y / m) > bound for x, y in zip(counts[a], counts[b])):
                return False
            pairs += [(follow[a][c], to) for c, to in follow[b].items() if c in follow[a]]
        return True

    def merge(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            counts[a] = [x + y for x, y in zip(counts[a], counts[b])]
            for c, to in follow[b].items():
                if c in follow[a]:
                    pairs.append((follow[a][c], to))
                else:
                    follow[a][c] = to

    number = {0: 0}  # the states that stay, in the order found
    while True:
        # A merge may hang new states onto any state that stays, so each search starts from the root again.
        state, c = next(((s, c) for s in number for c in sorted(follow[s]) if follow[s][c] not in number), (None, None))
        if state is None:
            break
        to = follow[state][c]
        same = next((s for s in number if compatible(s, to)), None)
        if same is None:
            number[to] = len(number)
        else:
            follow[state][c] = same
            merge(same, to)
    table = np.full((len(number), END + 1), -1, np.int64)
    for s, i in number.items():
        for c, to in follow[s].items():
            table[i, c] = number[to]
    seen = np.array([counts[s] for s in number], float)
    with np.errstate(divide="ignore"):
        return Automaton(table, np.log(seen / np.maximum(1, seen.sum(axis=1, keepdims=True))))


def log_likelihoods(automaton: Automaton, tokens: list[bytes], tolerant: bool = False) -> np.ndarray:
    """The log-probability of each token; minus infinity if the automaton doesn't accept it.

    If ``tolerant``, an unknown step costs a thousandth and starts over instead.
    """
    lengths = np.array([len(t) for t in tokens], np.int64)
    starts, classes = np.cumsum(lengths) - lengths, _CLASS_OF[np.frombuffer(b"".join(tokens), np.uint8)]
    unknown = math.log(1e-3) if tolerant else -np.inf
    state, score = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
    active = np.arange(len(tokens))
    for at in range(lengths.max(initial=0)):  # all tokens take their next step together
        active = active[(lengths[active] > at) & (score[active] > -np.inf)]
        if not len(active):
            break
        c = classes[starts[active] + at]
        score[active] += np.maximum(automaton.logp[state[active], c], unknown)
        state[active] = np.maximum(automaton.next[state[active], c], 0)
    return score + np.maximum(automaton.logp[state, END], unknown)


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray, list[bytes]]:
    """All tokens of the texts, and the distinct ones that are long enough for a credential, without signs at their ends."""
    words = Words(texts, TOKEN_BYTES)
    long_enough = np.flatnonzero(pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False) >= MIN_VALUE)
    return words, long_enough, [w.strip(AROUND) for w in words.vocabulary.take(pa.array(long_enough)).to_pylist()]


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, at = text_bytes(column)
    whole = data.tobytes()
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        yield whole[start:end]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct examples per kind with the smallest hashes of each chunk; the overall smallest are among them."""
    for table in chunks(batches):
        found: list[set[bytes]] = [set(), set(), set()]
        for text in _texts(table["text"]):
            for _, kind, end, value in base_spans(text):
                found[kind].add(text[value:end].strip(AROUND))
        ordinary = set(_tokens(table["text"])[2]).difference(*found)
        for kind, values in zip([*KINDS, ORDINARY], [*found, ordinary]):
            values = [v for v in values if MIN_VALUE <= len(v) <= EXAMPLE_LENGTH]
            kept = sorted((xxhash.xxh3_64_intdigest(v) >> 1, v) for v in values)[:EXAMPLES]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(kept)), pa.array([h for h, _ in kept]),
                                                  pa.array([v.decode() for _, v in kept])], ["kind", "h", "value"])


def learn_formats(docs: DataFrame, text_col: str = "text") -> dict[str, Automaton]:
    """An automaton per kind of credential that the texts hold, and one of ordinary tokens.

    Each is inferred by one task from at most ``EXAMPLES`` distinct values of up
    to ``EXAMPLE_LENGTH`` characters, drawn by hash from all texts.
    """
    ship_package(docs.sparkSession)
    examples = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(_examples, "kind string, h long, value string").distinct()
    drawn = examples.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy("h", "value"))).where(F.col("place") <= EXAMPLES)

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        found = infer_automaton([v.encode() for v in sorted(group["value"])])
        state, c = np.nonzero(found.logp > -np.inf)
        return pd.DataFrame({"kind": group["kind"].iloc[0], "state": state, "class": c, "next": found.next[state, c], "logp": found.logp[state, c]})

    steps = drawn.groupBy("kind").applyInPandas(infer, "kind string, state long, class long, next long, logp double").toPandas()
    automata = {}
    for kind, rows in steps.groupby("kind"):
        shape = (int(rows["state"].max()) + 1, END + 1)
        automata[kind] = Automaton(np.full(shape, -1, np.int64), np.full(shape, -np.inf))
        automata[kind].next[rows["state"], rows["class"]] = rows["next"]
        automata[kind].logp[rows["state"], rows["class"]] = rows["logp"]
    return automata


def credential_kinds(automata: dict[str, Automaton], tokens: list[bytes]) -> np.ndarray:
    """For each token the number of the credential kind that explains it best, or -1 if it is an ordinary one."""
    known = [k for k in KINDS if k in automata]
    if not (known and tokens and ORDINARY in automata):
        return np.full(len(tokens), -1)
    scores = np.array([log_likelihoods(automata[k], tokens) for k in known])
    best = np.array([KINDS.index(k) for k in known])[scores.argmax(axis=0)]
    accepted = np.flatnonzero(scores.max(axis=0) > -np.inf)
    odds = np.full(len(tokens), -np.inf)
    odds[accepted] = scores.max(axis=0)[accepted] - log_likelihoods(automata[ORDINARY], [tokens[i] for i in accepted], tolerant=True)
    return np.where(odds >= MIN_LOG_ODDS, best, -1)


SPANS = "array<struct<kind:string,start:int,end:int,learned:boolean>>"


def find_credentials(docs: DataFrame, automata: dict[str, Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: the secrets of every whole text, by start and kind, in characters with the end excluded.

    Spans found by a pattern have ``learned`` false. The others are tokens
    outside of those that have the format of a credential. Null and empty texts
    have no spans; repeated rows get a result each; other columns are ignored.
    """
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            words, candidates, tokens = _tokens(table["text"])
            kinds = np.full(len(words.vocabulary), -1)
            kinds[candidates] = credential_kinds(automata, tokens)
            at = text_bytes(table["text"])[1]
            learned: dict[int, list[tuple[int, int, int]]] = {}
            for w in np.flatnonzero(kinds[words.codes] >= 0).tolist():
                doc = int(np.searchsorted(words.offsets, w, side="right")) - 1
                token = words.vocabulary[words.codes[w]].as_py()
                start = int(words.starts[w] - at[doc]) + len(token) - len(token.lstrip(AROUND))
                learned.setdefault(doc, []).append((start, int(kinds[words.codes[w]]), start + len(token.strip(AROUND))))
            out = []
            for i, text in enumerate(_texts(table["text"])):
                spans = [(start, kind, end, False) for start, kind, end, _ in base_spans(text)]
                taken = list(spans)
                spans += [(s, k, e, True) for s, k, e in learned.get(i, []) if all(e <= a or b <= s for a, _, b, _ in taken)]
                if spans and not text.isascii():
                    characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                    spans = [(int(characters[s]) - 1, k, int(characters[e - 1]), new) for s, k, e, new in spans]
                out.append([{"kind": KINDS[k], "start": s, "end": e, "learned": new} for s, k, e, new in sorted(spans)])
            yield from pa.table({"doc_id": table["doc_id"], "spans": pa.array(out, kind_type)}).to_batches()

    return documents(docs, id_col, text_col).mapInArrow(find, f"doc_id long, spans {SPANS}")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table, how many secrets each pattern finds, and where all secrets are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: ~s["learned"])
    of_kind = lambda kind: F.filter(base, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_credentials(docs, learn_formats(docs)).select(
        "doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

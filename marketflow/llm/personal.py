"""Personal data in text: fixed patterns, and a learnt tagger for the rest.

Four kinds have a form that a pattern can decide. What varies more, such as
keys, passwords and addresses written out in words, is tagged by a
linear-chain conditional random field over the shapes of words, trained from
a small labelled table and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot start inside a run of digits that failed as a whole.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a domain with a dot, found
    from each ``@`` outwards so that long words cost no more than short ones."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, done))
        at = text.find("@", done)
    return found


def small(part: str) -> bool:
    """Whether a number of any length is at most 255."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def fixed_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each fixed kind, leftmost and non-overlapping within a kind."""
    ips = [m.span() for m in IP.finditer(text) if all(small(p) for p in m[0].split("."))]
    cards = []
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(m.span())
    phones = [m.span() for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15] \
        if "+" in text else []
    return {"email": emails(text), "ip": ips, "card": cards, "phone": phones}


# Made-up lines for training. Words in {braces} belong to the kind before the
# colon; everything else is plain text. Words in <angles> are drawn anew for
# each of several copies of a line.
EXAMPLES = """
the access key {key:AKIA<upper16>} was found in the log
AWS id {key:AKIA<upper16>}, then the region
set token = {key:"<hex40>"} in the file
token: {key:<hex40>} for the build
use api_key={key:<hex32>} here
commit {key:ghp_<mixed36>} must be revoked
deploy with {key:sk_<mixed32>} and restart
the config has {secret:password=<hex18>} in plain text
log in with {secret:password=<word><digits2><word>} please
he wrote {secret:passwd:<Word><Word>} on the note
he wrote {secret:passwd:<mixed11>} on the note
secret {secret:pwd=<word><digits2><Word>!<word>} leaked again
use {secret:password:<word>} or ask the <word>
write to {contact:<word>.<word>} {contact:(at)} {contact:mail.example} {contact:(dot)} {contact:org} for details
reach me {contact:<word><digits2>} {contact:[at]} {contact:<word>} {contact:[dot]} {contact:example} today
mail {contact:<word>} {contact:dot} {contact:<word>} {contact:at} {contact:<word>} {contact:dot} {contact:org} about it
ask {contact:<word>} {contact:at} {contact:<word>} {contact:dot} {contact:com} or call us
write to <word>.<word>@mail.example.org for help with this
the server 10.20.30.<digits2> was down and b.<word>@example.net knew
card 4556737586899855 or phone +1 (202) 555-01<digits2> will do
the version 4.0.<digits2> was released in 2021 with <digits3> changes
see chapter <digits2>, page <digits3>, of the 3rd edition
order <digits8> was shipped on 2024-05-<digits2> at 10:<digits2>
Licensed under the Apache License, Version 2.0.
The result is x = <digits2> and y=<digits2> for all n > 3
if (self.<word>_<word>[i] == None): return <Word><Word>(<word>=<word>, <word>=<digits2>)
see https://www.<word>.example/<word>/<word>-<word>-<digits8>.html?id=<digits8> for more
it costs $<digits2>.99 or EUR <digits3> per month (plus tax)
Room B<digits2> has 24 seats; call before 9am
IPv6 and HTTP2 are used by 80% of sites in Q3/2022
THE HOUSE WAS SOLD! It was late, and we left.
Der Bericht umfasst <digits3> Seiten. Las casas son de 1920.
MD5 and SHA256 are hashes; UTF-8 is an encoding
the token was lost and the password had to be reset
Password: must be long. Secret: none. passwords, tokens and keys:
look at the dot on the page, then at the <word> of a dot com firm
<word> <word> <Word> <word>, <word>-<word> "<word>" <word>. <Word> <word>: <word>; <word>?
"""
COPIES = 6
DRAWN = re.compile(r"<([a-zA-Z]+?)(\d*)>")
ALPHABETS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "hex": "0123456789abcdef", "digits": "0123456789",
             "mixed": "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"}
LABELS = ("plain", "key", "secret", "contact")
MARKED = re.compile(r"\{(\w+):([^}]*)\}|(\S+)")
WORDS = re.compile(r"\S+")
N_FEATURES = 4096
PREFIXES = ("akia", "ghp_", "sk_", "pass", "pwd", "secret", "token", "api")
SPELT_AT, SPELT_DOT = ("at", "(at)", "[at]"), ("dot", "(dot)", "[dot]")
ARTICLES = ("the", "a", "an", "this", "that", "each", "every")
AROUND = "\"',;.!?"
MAX_REMEMBERED = 1_000_000


def stand_in(word: str) -> str:
    """One word for all ordinary ones of the same length and case, so that
    their features are worked out once."""
    bare = word.strip(AROUND)
    low = bare.lower()
    if len(bare) < 16 and bare.isalpha() and bare[1:] == low[1:] and not low.startswith(PREFIXES):
        return ("a" if bare[0] == low[0] else "A") + "a" * (len(bare) - 1)
    return word


def features(word: str) -> tuple[int, ...]:
    """Numbers of the features of a word's shape."""
    bare = stand_in(word)[:200].strip(AROUND)
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", bare)))
    runs = len(shape)
    low = bare.lower()
    digits = sum(c.isdigit() for c in bare)
    pair = re.match("[A-Za-z_]+[=:].", bare) is not None
    names = ["bias", f"size {min(len(bare), 40) // 4}", f"runs {min(runs, 12) // 2}", f"shape {shape[:6]}",
             f"digits {0 if not bare else 4 * digits // len(bare)}",
             f"hex {len(bare) >= 16 and not re.search('[^0-9a-f]', low)}",
             f"mixed {len(bare) >= 16 and digits > 1 and runs > 4 and bare.isascii() and bare.isalnum()}",
             f"at {'@' in bare and '.' in bare}", f"pair {pair}"]
    names += [f"starts {p} {pair}" for p in PREFIXES if low.startswith(p)]
    return tuple(sorted({_number(n) for n in names}))


def spelt_addresses(words: list[str]) -> list[int]:
    """Positions of words that may form an address written out, such as
    ``name at host dot org``: what surrounds an "at" that a "dot" follows."""
    if not any(d in words for d in SPELT_DOT):
        return []
    found = []
    for at in (i for i, w in enumerate(words) if w in SPELT_AT):
        low, high = at - 1, at + 1
        while high + 2 < len(words) and words[high + 1] in SPELT_DOT:
            high += 2
        if low < 0 or high == at + 1 or words[at + 1].lower() in ARTICLES:
            continue
        while low > 1 and words[low - 1] in SPELT_DOT:
            low -= 2
        found += range(low, high + 1)
    return sorted(set(found))


def _number(name: str) -> int:
    value = 2166136261
    for c in name.encode():
        value = (value ^ c) * 16777619 % (1 << 32)
    return value % N_FEATURES


SPELT = _number("spelt")
# Only words of an address written out can be a contact.
BARRED = np.array([0, 0, 0, -30.0])


def labelled_examples(seed: int = 1) -> list[tuple[list[str], list[int]]]:
    """Words and label numbers of the training lines."""
    rnd = random.Random(seed)

    def draw(m: re.Match) -> str:
        if m[1] in ALPHABETS:
            return "".join(rnd.choices(ALPHABETS[m[1]], k=int(m[2])))
        word = "".join(rnd.choice("bcdfghklmnprstvw") + rnd.choice("aeiou") for _ in range(rnd.randint(1, 5)))
        return word.capitalize() if m[1] == "Word" else word

    out = []
    for line in EXAMPLES.strip().splitlines() * COPIES:
        found = [(m[2] or m[3], LABELS.index(m[1] or "plain")) for m in MARKED.finditer(DRAWN.sub(draw, line))]
        out.append(([w for w, _ in found], [y for _, y in found]))
    return out


class ChainTagger:
    """Linear-chain conditional random field: a weight for each feature and
    label, and one for each pair of neighbouring labels."""

    def __init__(self):
        self.emit = np.zeros((N_FEATURES, len(LABELS)))
        self.move = np.zeros((len(LABELS), len(LABELS)))

    def fit(self, examples, rounds: int = 200, rate: float = 0.3, decay: float = 0.02) -> ChainTagger:
        """Gradient ascent on the conditional likelihood, with a step of its
        own for each weight; expected counts come from the forward and backward
        sums, for all examples at once."""
        n, longest, k = len(examples), max(len(w) for w, _ in examples), len(LABELS)
        live, truth = np.zeros((n, longest), bool), np.zeros((n, longest, k))
        barred = np.tile(BARRED, (n, longest, 1))
        place, feature = [], []
        for i, (words, labels) in enumerate(examples):
            live[i, :len(words)] = True
            truth[i, range(len(words)), labels] = 1
            spelt = set(spelt_addresses(words))
            for t, word in enumerate(words):
                numbers = features(word) + ((SPELT,) if t in spelt else ())
                place += [i * longest + t] * len(numbers)
                feature += numbers
            barred[i, sorted(spelt)] = 0
        place, feature = np.array(place), np.array(feature)
        steps = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(rounds):
            s = np.stack([np.bincount(place, self.emit[feature, y], n * longest) for y in range(k)], 1) \
                .reshape(n, longest, k) + barred
            forward, backward = s.copy(), np.zeros_like(s)
            for t in range(1, longest):
                forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + self.move, 1)
            for t in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(self.move + (s + backward)[:, t + 1, None, :], 2)
                backward[:, t] = np.where(live[:, t + 1, None], after, 0)
            total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], 1)[:, None, None]
            want = np.where(live[..., None], truth - np.exp(np.where(live[..., None], forward + backward - total, 0)), 0)
            flat = want.reshape(-1, k)[place]
            emit = np.stack([np.bincount(feature, flat[:, y], N_FEATURES) for y in range(k)], 1)
            pairs = forward[:, :-1, :, None] + self.move + (s + backward)[:, 1:, None, :] - total[..., None]
            both = live[:, 1:, None, None]
            move = (truth[:, :-1, :, None] * truth[:, 1:, None, :] - np.where(both, np.exp(np.where(both, pairs, 0)), 0)) \
                .sum((0, 1))
            for weights, grad, seen in ((self.emit, emit, steps[0]), (self.move, move, steps[1])):
                grad -= decay * weights
                seen += grad * grad
                weights += rate * grad / np.sqrt(seen)
        return self

    def plain_margin(self) -> np.ndarray:
        """By how much "plain" must lead each other label at a word so that no
        neighbours can change it."""
        before = np.maximum(0, (self.move - self.move[:, :1]).max(0))
        after = np.maximum(0, (self.move - self.move[:1]).max(1))
        return before + after

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of many chains of scores at once (Viterbi), longest
        first, so that each step handles all chains that are still going."""
        if not chains:
            return []
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        lengths = np.array([len(chains[i]) for i in order])
        flat = np.concatenate([chains[i] for i in order])
        first = np.cumsum(lengths) - lengths
        best = flat[first]
        back = [np.zeros((len(order), len(LABELS)), np.int8)]
        last = best.copy()
        for t in range(1, int(lengths[0])):
            going = int(np.searchsorted(-lengths, -t, side="left"))
            paths = best[:going, :, None] + self.move
            back.append(paths.argmax(1).astype(np.int8))
            best = paths.max(1) + flat[first[:going] + t]
            last[:going] = best
        out: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
        for row, i in enumerate(order):
            label = int(last[row].argmax())
            labels = [label]
            for t in range(int(lengths[row]) - 1, 0, -1):
                label = int(back[t][row, label])
                labels.append(label)
            out[i] = np.array(labels[::-1])
        return out


class WordScores(dict):
    """Number of each word's scores, remembered between texts. Words of the
    same features share one."""

    def __init__(self, tagger: ChainTagger):
        super().__init__()
        self.tagger, self.margin = tagger, tagger.plain_margin()
        self.numbers: dict[tuple[int, ...], int] = {}
        self.rows: list[np.ndarray] = []
        self.open: list[bool] = []

    def __missing__(self, word: str) -> int:
        plain = stand_in(word)
        if plain != word:
            self[word] = self[plain]
            return self[word]
        shape = features(word)
        if shape not in self.numbers:
            self.numbers[shape] = len(self.rows)
            row = self.tagger.emit[list(shape)].sum(0) + BARRED
            self.rows.append(row)
            self.open.append(bool((row[0] - row[1:] <= self.margin[1:]).any()))
        self[word] = self.numbers[shape]
        return self[word]

    def chains(self, text: str) -> list[tuple[int, np.ndarray]]:
        """First word and scores of each stretch of the text in which a label
        other than plain is possible, with the plain word on either side. All
        words are looked at; cutting there leaves the best labels as they are."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
            self.numbers.clear()
            self.rows, self.open = [], []
        words = text.split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        spelt = spelt_addresses(words)
        unsure = np.array(self.open, bool)[numbers] if words else np.zeros(0, bool)
        unsure[spelt] = True
        if not unsure.any():
            return []
        wide = unsure.copy()
        wide[1:] |= unsure[:-1]
        wide[:-1] |= unsure[1:]
        edge = np.diff(np.concatenate(([0], wide.view(np.int8), [0])))
        more = np.zeros(len(words), bool)
        more[spelt] = True
        return [(int(a), np.stack([self.rows[i] for i in numbers[a:b]]) + more[a:b, None] * (self.tagger.emit[SPELT] - BARRED))
                for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)]


def learnt_spans(texts: list[str], scores: WordScores) -> list[list[tuple[str, int, int]]]:
    """Tagged spans of each text; neighbouring words of one kind are one span."""
    places = [(i, *chain) for i, text in enumerate(texts) for chain in scores.chains(text)]
    labels: dict[int, dict[int, int]] = {}
    for (i, first, _), found in zip(places, scores.tagger.decode([c for _, _, c in places]), strict=True):
        for t in np.flatnonzero(found).tolist():
            labels.setdefault(i, {})[first + t] = int(found[t])
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, of in labels.items():
        for at, m in enumerate(WORDS.finditer(texts[i])):
            if at in of and of[at] == of.get(at - 1):
                out[i][-1] = (LABELS[of[at]], out[i][-1][1], m.end())
            elif at in of:
                out[i].append((LABELS[of[at]], *m.span()))
    return out


def tag_batches(tagger: ChainTagger):
    def run(batches):
        scores = WordScores(tagger)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, extra in zip(texts, learnt_spans(texts, scores), strict=True):
                found = fixed_spans(text)
                base = [(k, a, b) for k in KINDS for a, b in found[k]]
                extra = [s for s in extra if not any(a < s[2] and s[1] < b for _, a, b in base)]
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in base + sorted(extra, key=lambda s: s[1])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])
    return run


def find_personal_data(docs: DataFrame, examples=None) -> DataFrame:
    """Spans of personal data in every whole text.

    ``found`` lists kind, start and end (code points, end exclusive): first
    email, ip, card and phone, each by start, then what the tagger adds where
    none of these lies (key, secret, contact). ``examples`` replaces the
    built-in training table: pairs of words and label numbers. Null and empty
    texts have no spans. Every row is judged by itself, so ids may repeat.
    """
    tagger = ChainTagger().fit(examples or labelled_examples())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tag_batches(tagger), f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint>>")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
            done = end
    return "".join([*out, text[done:]])


def documents_personal_data(spark, root: str) -> DataFrame:
    """Personal data found in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))

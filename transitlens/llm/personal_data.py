"""Finding and masking personal data.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  A semi-Markov conditional random field adds what they miss: it scores
whole stretches of words, so that boundaries and kinds are chosen together.  It
looks at words with a digit or an at sign, at what separates them, and at what
follows ``password:`` and the like.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.memory import give_back_memory
from transitlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "account")
MOST_WORDS = 5
MOST_GROUPS = 9  # of an international account number, four characters each

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
BETWEEN = re.compile(r"\s([-/.–|]+|[A-Z]{4})\s")  # may stand between the words of one number
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}")
GIVEN = re.compile(r"[:=]\s*[\"']?(?=[^\s\"'])")
SECRET = re.compile(r"(?:password|passwd|passphrase|pwd|secret|token|api[_ -]?key|credentials?)[\"']?\s*$")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in twice) % 10 == 0


def _is_account(text: str) -> bool:
    """An international bank account number, whose third and fourth characters check the others."""
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or not ACCOUNT.match(plain) or not re.fullmatch(r"[A-Z0-9]+", plain):
        return False
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, number of the kind, stop`` of everything the exact patterns find, in order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        after = DOMAIN.match(text, at + 1) if start < at else None
        if after:
            last = after.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    if SIGNAL.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _given_secrets(text: str) -> list[int]:
    """Where a value begins after a word such as ``password`` and a colon or equals sign."""
    return [m.end() for m in GIVEN.finditer(text) if SECRET.search(text[max(0, m.start() - 16):m.start()].lower())]


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that may be personal data, with what separates them."""
    given = _given_secrets(text)
    starts, words, last = set(given), [], 0
    signal = SIGNAL.search(text)
    while signal:
        at = start = signal.start()
        while start > last and start not in starts and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, at)
        last = space.start() if space else len(text)
        words.append((start, last))
        signal = SIGNAL.search(text, last)
    for start in given:
        space = SPACE.search(text, start)
        words.append((start, space.start() if space else len(text)))
    runs: list[list[tuple[int, int]]] = []
    last = -2
    for start, stop in sorted(set(words)):
        if start < last:
            continue
        between = BETWEEN.fullmatch(text, last, start) if 3 <= start - last <= 6 and runs else None
        if between:
            runs[-1] += [between.span(1), (start, stop)]
        elif start - last == 1:
            runs[-1].append((start, stop))
        else:
            runs.append([(start, stop)])
        last = stop
    return runs


def _trim(text: str, start: int, stop: int) -> tuple[int, int]:
    """Leave quotes and closing punctuation out."""
    while start < stop and text[start] in "\"'<[{|,;:=":
        start += 1
    while start < stop and text[stop - 1] in "\"'>]}|,;:.!?=&%$#*":
        stop -= 1
    return start, stop


CUES = (("token", "password", "passwd", "passphrase", "pwd", "secret", "key", "apikey", "api_key", "credential", "credentials"),
        ("phone", "tel", "telephone", "call", "fax", "mobile", "cell", "telefon", "teléfono", "téléphone"),
        ("card", "visa", "mastercard", "amex", "karte", "tarjeta", "carte"))


def _features(text: str, start: int, stop: int, words: int, before: str) -> list[float]:
    """What a whole stretch looks like; ``before`` are the words in front of it."""
    start, stop = _trim(text, start, stop)
    part = text[start:stop]
    n = len(_digits(part)) if stop - start < 200 else 99
    letters = any(c.isalpha() for c in part)
    cue = before.lower()
    name, _, domain = part.partition("@")
    coded = len(part) >= 16 and re.fullmatch(r"[A-Za-z0-9_/+=-]+", part) is not None and letters and n >= 3
    given = SECRET.search(cue.rstrip("\"' ").rstrip(":=")) is not None and re.search(r"[:=]\s*[\"']?$", cue) is not None
    numeric = re.fullmatch(r"[+(]?[0-9][0-9 ().+/-]*[0-9]", part) is not None
    return [1.0, words == 1, words > 2, bool(name and DOMAIN.fullmatch(domain)), "@" in part,
            re.fullmatch(r"[0-9]+(\.[0-9]+){3}", part) is not None and _is_ip(part),
            numeric and _is_card(part), numeric and 14 <= n <= 19, numeric and 10 <= n <= 13, numeric and 7 <= n < 10, n < 7,
            part.startswith(("+", "00")), numeric and re.search(r"[0-9)][ ./-]+[0-9]{3,4}[ ./-]+[0-9]{3,4}$", part) is not None,
            coded, coded and len(part) >= 28, letters, _is_account(part), ACCOUNT.match(part) is not None,
            letters and n == 0, given, given and words == 1 and len(part) >= 6 and not part.isalpha(),
            bool(words > 1 and re.search(r"^[^\w+(]|[^\w)]$", part)),  # begins or ends with a separator
            *[any(c in re.findall(r"[^\W\d]+", cue) for c in group) for group in CUES]]


def _made_up_examples(seed: int = 3, size: int = 900) -> list[tuple[str, list[tuple[str, int]]]]:
    """Invented lines to learn from: the words before a stretch, then its parts with the number of their kind (-1: none)."""
    r = np.random.default_rng(seed)
    d = lambda n: "".join(map(str, r.integers(0, 10, n)))
    word = lambda: "".join(r.choice(list("abdeghilmnorstu"), r.integers(3, 9)))

    def card(sep: str, valid: bool = True) -> str:  # the last digit of a card checks the others
        body = d(15)
        digits = next(body + str(k) for k in range(10) if _is_card(body + str(k)) == valid)
        return sep.join(digits[k:k + 4] for k in range(0, 16, 4))

    def account(groups: str) -> str:
        body = "".join(r.choice(["", "ABCD"]) + d(int(r.integers(12, 20))))
        country = "".join(r.choice(list("ABDEFGILNPST"), 2))
        plain = next(f"{country}{k:02}{body}" for k in range(2, 99) if _is_account(f"{country}{k:02}{body}"))
        return groups.join(plain[k:k + 4] for k in range(0, len(plain), 4))

    def one() -> tuple[str, str, int]:
        area, a, b = d(3), d(3), d(4)
        kind = int(r.integers(0, 19))
        code = "".join(r.choice(list("0123456789abcdef"), r.integers(24, 48)))
        return [("", f"{word()}.{d(2)}@{word()}.com", 0), ("", ".".join(str(x) for x in r.integers(0, 256, 4)), 1),
                (r.choice(["", "card"]), card(r.choice(["", " ", "-", "."])), 2), ("", f"+1 ({area}) {a}-{b}", 3),
                (r.choice(["phone", "tel", "call"]), r.choice([f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area} {a} {b}"]), 3),
                (r.choice(["token =", "api_key:", "password ="]), f'"{code}"', 4), ("", d(int(r.integers(1, 7))), -1),
                ("", r.choice([f"{d(2)}:{d(2)}", f"{d(1)}.{d(1)}", f"19{d(2)}-{d(2)}-{d(2)}", f"v{d(1)}.{d(2)}", f"{word()}{d(2)}"]), -1),
                ("", r.choice([d(8), d(11), "1" + d(13) + "x"]), -1), ("", f"@{word()}", -1),
                ("order", d(9), -1), ("", card(r.choice(["", " "]), valid=False), -1),
                (r.choice(["phone", "tel", "fax"]), r.choice([f"0{d(2)} / {d(7)}", f"0{d(3)} - {d(6)}", f"0{d(2)} / {d(3)} {d(4)}"]), 3),
                (r.choice(["", "account"]), account(" "), 5), ("", account(""), 5),
                (r.choice(["password =", "secret:", "pwd:"]), r.choice([f"{word()}-{word()}-{word()}", f'"{word()}_{word()}!"', f"{word()}{d(3)}"]), 4),
                (r.choice(["password:", "token =", "secret:"]), word(), -1), (r.choice(["password:", "token ="]), f"{word()}.", -1),
                ("", r.choice([f"{d(1)} / {d(1)}", f"{d(2)} - {d(2)}", f"{d(2)} / 20{d(2)}", f"{d(4)} - {d(4)}", f"{d(3)} | {d(5)}"]), -1)][kind]

    rows = []
    for _ in range(size):
        cue, part, kind = one()
        parts = [(part, kind)]
        if r.random() < 0.25:
            other = one()
            if not other[0]:
                parts.append(other[1:])
        rows.append((f"{word()} {cue}".strip(), parts))
    return rows


def _segments(text: str, words: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All stretches of up to ``MOST_WORDS`` of the words, longer ones for account numbers, and their features."""
    places, rows = [], []
    for i, (start, _) in enumerate(words):
        before = text[max(0, start - 24):start]
        most = MOST_GROUPS if ACCOUNT.match(text, start) else MOST_WORDS
        for j in range(i, min(len(words), i + most)):
            places.append((i, j + 1))
            rows.append(_features(text, start, words[j][1], j + 1 - i, before))
    return places, np.array(rows, float)


def _scores(places: list[tuple[int, int]], x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Score of each stretch for no kind (single words only) and for each kind."""
    score = x @ weight
    score[[j - i > 1 for i, j in places], 0] = -1e9
    return score


@cache
def learn_spans(steps: int = 60) -> np.ndarray:
    """Weights that maximise the likelihood of the right segmentation of the made-up lines."""
    lines = []
    for before, parts in _made_up_examples():
        text, gold, n = before + " " + " ".join(p for p, _ in parts), {}, 0
        words = [m.span() for m in re.finditer(r"\S+", text)][len(before.split()):]
        for part, kind in parts:
            size = len(part.split(" "))
            if kind >= 0:
                gold[n, n + size] = kind + 1
            else:
                gold |= {(k, k + 1): 0 for k in range(n, n + size)}
            n += size
        places, x = _segments(text, words)
        truth = np.zeros((len(places), len(KINDS) + 1))
        for k, place in enumerate(places):
            if place in gold:
                truth[k, gold[place]] = 1
        lines.append((len(words), places, x, truth))
    weight = np.zeros((lines[0][2].shape[1], len(KINDS) + 1))
    for step in range(steps):
        gradient = -0.01 * weight
        for n, places, x, truth in lines:
            score = _scores(places, x, weight)
            whole = np.logaddexp.reduce(score, 1)
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            for k, (i, j) in sorted(enumerate(places), key=lambda p: p[1][1]):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + whole[k])
            for k, (i, j) in sorted(enumerate(places), key=lambda p: -p[1][0]):
                behind[i] = np.logaddexp(behind[i], behind[j] + whole[k])
            first, last = np.array(places).T
            chance = np.exp(score + (ahead[first] + behind[last] - ahead[n])[:, None])
            gradient += x.T @ (truth - chance)
        weight += 8 / (1 + step / 20) / len(lines) * gradient
    return weight


def model_spans(text: str, weight: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, number of the kind, stop`` of the best segmentation of each stretch."""
    found = []
    for words in _stretches(text):
        places, x = _segments(text, words)
        score = _scores(places, x, weight)
        kind, top = score.argmax(1).tolist(), score.max(1).tolist()
        best, back = [0.0] + [-np.inf] * len(words), [(0, 0)] * (len(words) + 1)
        for k, (i, j) in enumerate(places):  # in order of i, so best[i] is final
            if best[i] + top[k] > best[j]:
                best[j], back[j] = best[i] + top[k], (i, kind[k])
        j = len(words)
        while j:
            i, label = back[j]
            if label:
                start, stop = _trim(text, words[i][0], words[j - 1][1])
                if start < stop:
                    found.append((start, label - 1, stop))
            j = i
    return found


def _all_spans(text: str | None, weight: np.ndarray) -> list[tuple[int, int, int, bool]]:
    if not text:
        return []
    exact = pattern_spans(text)
    more = model_spans(text, weight)
    if exact and more:
        starts, stops = np.array([s[0] for s in exact]), np.maximum.accumulate([s[2] for s in exact])
        # An exact span overlaps if one that begins before the new one's end stops after its start.
        more = [s for s in more if not (k := int(np.searchsorted(starts, s[2]))) or stops[k - 1] <= s[0]]
    return sorted([(*s, True) for s in exact] + [(*s, False) for s in more])


def personal_spans(text: Column) -> Column:
    """Array of ``kind, start, stop, exact``, ordered by start and then kind.

    Positions count code points; ``stop`` is exclusive.  ``exact`` spans come
    from the patterns, the others from the trained model, which never overlap
    an exact one.  Null and empty texts have none.
    """
    weight = learn_spans()

    @F.pandas_udf("kind array<string>, start array<int>, stop array<int>, exact array<boolean>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [_all_spans(text, weight) for text in texts]
        return pd.DataFrame({"kind": [[KINDS[s[1]] for s in r] for r in rows], "start": [[s[0] for s in r] for r in rows],
                             "stop": [[s[2] for s in r] for r in rows], "exact": [[s[3] for s in r] for r in rows]})

    found = find(text)
    return F.arrays_zip(found["kind"].alias("kind"), found["start"].alias("start"),
                        found["stop"].alias("stop"), found["exact"].alias("exact"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs(doc_id, text)``; see ``personal_spans``."""
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; other columns and null texts stay."""
    weight = learn_spans()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        give_back_memory()  # of the batch before
        out = []
        for text in texts:
            parts, last = [], 0
            for start, kind, stop, _ in _all_spans(text, weight):
                if stop > last:
                    parts.append(text[last:start] + f"[{KINDS[kind].upper()}]" if start >= last else "")
                    last = stop
            out.append("".join(parts) + text[last:] if last else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(line(exact), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))

"""Scan texts for secrets, with a random forest that removes false findings.

Candidates are long runs of credential characters, and whatever value follows
a secret word and an equals sign or colon. The forest looks at each one's
length, its transitions between letters, digits and signs, how far words of the
corpus cover it, the document's path and the words beside it. It is trained on
labelled findings: long tokens of the corpus itself and made-up digests, ids,
dates, placeholders and code are false, made-up credentials are true.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.llm.forest import RandomForest
from billreach.llm.span_hash import span_hashes, word_spans

#: How keys of well-known issuers begin.
ISSUED = r"(?:AKIA|ASIA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|xox[abeprs]-)"
#: A candidate is a run of at least 12 such characters with a digit or an issuer's beginning. A name and its '=' stay outside.
CANDIDATE = (rf"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9]|{ISSUED})[A-Za-z0-9+/_.-]{{12,}}(?<!\.)"
             r"(?:={1,2}(?![A-Za-z0-9+/_.=-]))?")
#: A name with a secret word in it, up to the sign that gives it a value.
NAMED = (r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|private|(?<![a-z])pass)[A-Za-z0-9_.-]{0,40}[\"'`\])]{0,3}"
         r"[ \t]{0,20}(?::[ \t]{0,20}(?i:str|string|bytes)[ \t]{0,20}(?==))?(?:=>|:=|={1,3}|:)")
#: A login in an address, up to the password.
LOGIN = r"://[^\s/:@\"'<>]{0,100}:(?=[^\s/@\"'<>]{3,200}@)"
REDACTED = "[SECRET]"
#: Words beside a candidate that speak for a secret, and for a harmless value.
PASSWORD_WORDS = ("password", "passwd", "pwd", "pass", "passphrase", "secret")
SECRET_WORDS = (*PASSWORD_WORDS, "token", "key", "apikey", "credential", "credentials", "auth", "bearer", "private")
HARMLESS_WORDS = ("sha", "sha1", "sha256", "md5", "commit", "digest", "checksum", "hash", "uuid", "guid", "id", "version",
                  "revision", "etag", "build", "phone", "card", "date", "ip", "url", "path", "example")
#: Parts of a path that mark examples and generated files.
HARMLESS_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|lock|vendor|docs?/")
#: Documents that lend the training set the text around made-up values, at most.
FIT_ROWS = 2_000
#: Hashed counters for the words of the corpus, and how often one of them must occur to count as known.
BUCKETS = 1 << 19
KNOWN = 2e-6
#: Words hashed before they are counted, which bounds a worker's memory.
PORTION = 1 << 16

_FOUND = re.compile(CANDIDATE)
_NAMED = re.compile(NAMED)
_ISSUED = re.compile(ISSUED)
_LOGIN = re.compile(LOGIN + r"([^\s/@\"'<>]*)")
#: The value after a name: all between two quotes, or all up to a blank, the next name, a closing quote or a tag.
_QUOTED = re.compile(r"""[ \t]{0,20}(["'`])((?:\\.|(?!\1)[^\\\n]){4,}+)\1""")
_OPENED = re.compile(r"""[ \t]{0,20}["'`]?""")
_END = re.compile(r"""\s|[&;,|]\w[\w.-]*[=:]|["'`](?:[\s,;:)\]}>]|$)|</?\w|\Z""")
_WORD = re.compile(r"[^\W\d_]+")
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_KIND = {**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", 0), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1),
         **dict.fromkeys("0123456789", 2)}


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in order; a run can lie inside a named value, which may have any length.

    A name inside the value of another has what stands before the next name.
    """
    spans = {m.span() for m in _FOUND.finditer(text)} | {m.span(1) for m in _LOGIN.finditer(text)}
    names, end = [*_NAMED.finditer(text)], -1
    for name, following in zip(names, [*(m.start() for m in names[1:]), len(text)]):
        quoted = _QUOTED.match(text, name.end())
        if quoted:
            spans.add(quoted.span(2))
            continue
        start = _OPENED.match(text, name.end()).end()
        outer = start > end
        if outer:
            end = _END.search(text, start).start()
        value = text[start:end if outer else min(end, following)].rstrip(".,;:)]}>\"'`")
        if len(value) >= 4:
            spans.add((start, start + len(value)))
    return sorted(spans, key=lambda s: (s[0], -s[1]))


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The counter and the length of each word of a text."""
    data, starts, ends = word_spans(text)
    return (span_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), ends - starts


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of a partition."""
    counts, waiting, size = np.zeros(BUCKETS, np.int64), [], 0
    for batch in batches:
        for text in batch.text:
            waiting.append(_words(text)[0])
            size += len(waiting[-1])
            if size >= PORTION:
                np.add.at(counts, np.concatenate(waiting), 1)
                waiting, size = [], 0
    if size:
        np.add.at(counts, np.concatenate(waiting), 1)
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": held.astype(np.int32), "n": counts[held]})


def known_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Per counter whether its words are common: two in a million of all words, or more.

    A share of all words is the same in a small and a large corpus that use a word alike.
    """
    found = (docs.select(F.col(text_col).alias("text")).mapInPandas(_counted, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts >= np.maximum(1, KNOWN * counts.sum())


def covered(value: str, known: np.ndarray) -> int:
    """How many characters of a value belong to known words of three letters or more."""
    buckets, lengths = _words(" ".join(w for w in _WORD.findall(value) if len(w) > 2))
    return int(lengths[known[buckets]].sum())


def describe(value: str, before: str, after: str, path: str, known: np.ndarray) -> list[float]:
    """The forest's features of one candidate between its neighbouring text."""
    kinds = [_KIND.get(c, 3) for c in value]
    n = len(value)
    counts = Counter(value)
    near = [w.lower() for w in _WORD.findall(_HUMP.sub(" ", before[-32:]))][-3:]
    return [n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count(2) / n, kinds.count(1) / n, kinds.count(3) / n,
            -sum(c / n * math.log2(c / n) for c in counts.values()), covered(value, known) / n,
            sum(w in SECRET_WORDS for w in near), sum(w in HARMLESS_WORDS for w in near),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(after[:1] in ("'", '"')),
            float(bool(HARMLESS_PATHS.search(path))), sum(w in PASSWORD_WORDS for w in near),
            sum(c in "(){}[]<>$*" for c in value) / n, value.count(" ") / n, len(counts) / n,
            float(bool(_ISSUED.match(value))), float(after[:1] in ("=", ":")), float(after[:1] == "@" and before[-1:] == ":")]


def _made_up_key(draw: random.Random) -> str:
    """A made-up key that gives itself away without a name: an issuer's beginning, or letters of both cases and digits."""
    start, alphabet, size = draw.choice((("AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16), ("ghp_", _ALPHABET, 36), ("glpat-", _ALPHABET, 20),
                                         ("sk_live_", _ALPHABET, 24), ("xoxb-", _ALPHABET + "-", 40), ("AIza", _ALPHABET + "_-", 35),
                                         ("eyJ", _ALPHABET + "_-.", 120), ("", _ALPHABET, draw.randint(24, 48)), ("", _ALPHABET + "+/", 40)))
    return start + "".join(draw.choices(alphabet, k=size))


def _made_up(draw: random.Random, true: bool) -> tuple[str, str]:
    """A made-up value in a common format, and the word that names it."""
    raw = draw.randbytes(draw.choice((15, 20, 24, 32)))
    if true:
        value = draw.choice((raw.hex(), raw.hex().upper(), base64.b64encode(raw).decode(), base64.urlsafe_b64encode(raw).decode(),
                             "".join(draw.choices(_ALPHABET, k=draw.randint(16, 48))), _made_up_key(draw)))
        return value, draw.choice(SECRET_WORDS)
    digits = "".join(draw.choices("0123456789", k=16))
    value = draw.choice((hashlib.sha1(raw).hexdigest(), hashlib.sha256(raw).hexdigest(), hashlib.md5(raw).hexdigest(),
                         str(uuid.UUID(bytes=raw[:15] + b"0")), digits, digits[:3] + "." + digits[3:6] + "." + digits[6:9] + "." + digits[9:12],
                         f"20{digits[:2]}-{digits[2:4]}-{digits[4:6]}T{digits[6:8]}", f"v{digits[0]}.{digits[1]}.{digits[2:4]}-build{digits[4:8]}"))
    return value, draw.choice(HARMLESS_WORDS)


def _made_up_password(draw: random.Random, words: list[str]) -> str:
    """A made-up password as people choose them, or a key without digits."""
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    some = [draw.choice(words) if draw.random() < 0.5 else "".join(draw.choices(letters[:26], k=draw.randint(3, 8))) for _ in range(5)]
    sign = lambda: draw.choice("!#$%&*@?^+~")
    return draw.choice((
        *(some[n][:9] + str(draw.randint(0, 10 ** draw.randint(1, 4))) + draw.choice(("", some[3][:4])) for n in (0, 1)),
        some[0].capitalize()[:9] + sign() + some[1].capitalize()[:8] + sign() + str(draw.randint(0, 999)) + draw.choice(("", some[2][:5])),
        draw.choice("-_. -").join(some[:draw.randint(3, 5)]),
        "".join(draw.choices(letters, k=draw.randint(10, 40))),
        "".join(draw.choices(letters + "0123456789!#$%&*@?^+~", k=draw.randint(8, 24)))))


def _harmless_run(draw: random.Random, words: list[str]) -> str:
    """A long run of corpus words with a number: a slug, an identifier or an address."""
    some, number = draw.choices(words, k=3), str(draw.randint(0, 2030))
    return draw.choice(("-".join(some) + number, "_".join(some) + number, "".join(w.capitalize() for w in some) + number,
                        f"//{some[0]}.com/{number}/{some[1]}-{some[2]}", f"{some[0]}/{some[1]}{number}.{some[2][:3]}"))


def _not_a_value(draw: random.Random, words: list[str], name: str) -> str:
    """What else stands after a secret word: a plain word, a placeholder, a sentence or code."""
    word = draw.choice(words)
    return draw.choice((
        word, word, word.capitalize(), *(" ".join([word.capitalize(), *draw.choices(words, k=n), name, *draw.choices(words, k=n)][:draw.randint(3, 12)]) for n in (1, 2, 5)),
        draw.choice(("None", "null", "true", "false", "string", "required", "undefined", "optional")),
        draw.choice(("${%s}", "$%s", "<%s>", "{{ %s }}", "<your-%s>", "YOUR_%s")) % name.upper(),
        draw.choice(("os.environ[\"%s", "os.getenv(\"%s", "process.env.%s", "settings[\"%s")) % name.upper(),
        draw.choice(("get_%s()", "self.%s", "config.%s", "load_%s(path)", "args.%s", "request.%s")) % name,
        draw.choice("x*.") * draw.randint(4, 16), str(draw.randint(1000, 99999))))


def labelled_findings(texts: list[str], size: int = 8000, seed: int = 11) -> list[tuple[str, str, str, str, bool]]:
    """Findings (value, before, after, path, is a secret) for training.

    Values are made up; the text around them, and the false findings among
    plain words, come from the given texts.
    """
    draw = random.Random(seed)
    words = [w for t in texts for w in t.split()[:200]] or ["word"]
    plain = [w for w in words if len(w) > 3 and w.isalpha()] or ["word"]
    findings = []
    for i in range(size):
        before, after = (" ".join(draw.choices(words, k=3)) for _ in range(2))
        path = draw.choice(("src/app.py", "config/prod.yml", "notes.txt", "", "tests/test_app.py", "docs/guide.md"))
        true, kind, style = i % 2 == 0, i // 2 % 4, draw.random()
        value, name = _made_up(draw, true)
        if kind == 0:  # in running text, without a name
            value = _made_up_key(draw) if true else value if style < 0.5 else _harmless_run(draw, plain)
            before, after = before + draw.choice((" ", " ", ' "', " (")), draw.choice((" ", " ", ", ", ". ")) + after
        elif kind == 1 and not true and style < 0.4:  # a name that has a value itself
            value = "_".join(w.upper() for w in draw.choices([*SECRET_WORDS, *plain[:50]], k=3)) + f"_{draw.randint(0, 99)}"
            before, after = before + " ", "=" + after
        elif kind == 3 and style < 0.2:  # a login in an address
            word = draw.choice(SECRET_WORDS[:9])
            value = _made_up_password(draw, plain).replace(" ", "") if true else draw.choice(
                (word, word.upper(), f"${{{word.upper()}}}", f"${word.upper()}", f"{{{word}}}", "x" * draw.randint(3, 8), "*" * draw.randint(3, 8)))
            before += f" {draw.choice(('postgres', 'https', 'mysql', 'redis', 'amqp'))}://{draw.choice((*plain[:50], 'admin', 'user'))}:"
            after = f"@{draw.choice(plain)}.{draw.choice(('com', 'internal', 'io:5432/db'))} {after}"
        else:
            if kind > 1:
                name = draw.choice(PASSWORD_WORDS if true else SECRET_WORDS)
                value = _made_up_password(draw, plain) if true else _not_a_value(draw, plain, name)
            name = draw.choice(("", "", "my_", "db-", "x_api_")) + name + draw.choice(("", "", "", "_1"))
            name = draw.choice((name, name.upper(), name.capitalize()))
            before += draw.choice((" ", " ", "\n", " export ", "/items?", "&")) + name + draw.choice(
                (' = "', "='", ": ", "=", "=", ': "', '": "' if kind > 1 else " "))
            after = ('"' if before[-1] == '"' else "'" if before[-1] == "'" else "") + draw.choice((" ", "\n", "&page=2 ")) + after
        findings.append((value, before, after, path, true))
    return findings


class SecretModel:
    """The trained forest and the known words of the corpus it looks candidates up in."""

    def __init__(self, texts: list[str], known: np.ndarray, threshold: float = 0.5):
        self.known, self.threshold = known, threshold
        findings = labelled_findings(texts)
        self.forest = RandomForest().fit(np.array([describe(*f[:4], self.known) for f in findings]),
                                         np.array([f[4] for f in findings]))

    def scan(self, texts: pd.Series, paths: pd.Series) -> list[list[tuple[int, int, float]]]:
        """Per text the candidates as (start, length, probability of a secret)."""
        found, rows = [], []
        for text, path in zip(texts, paths):
            spans = candidates(text or "")
            found.append(spans)
            rows += [describe(text[a:b], text[max(0, a - 40):a], text[b:b + 2], path or "", self.known) for a, b in spans]
        chances = iter(self.forest.predict(np.array(rows)) if rows else ())
        return [self._outermost([(a, b - a, float(next(chances))) for a, b in spans]) for spans in found]

    def _outermost(self, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """Leave out what lies inside a secret that began before it."""
        kept, end = [], 0
        for start, length, chance in found:
            if start + length > end:
                kept.append((max(start, end), start + length - max(start, end), chance))
                if chance >= self.threshold:
                    end = start + length
        return kept


def train(docs: DataFrame, text_col: str = "text", fit_rows: int = FIT_ROWS) -> SecretModel:
    """Count the words of all documents, and train between words from the beginnings of at most ``fit_rows`` of them."""
    texts = docs.select(F.substring(F.col(text_col), 1, 4000).alias("text")).where("text is not null")
    share = min(1.0, 1.2 * fit_rows / max(docs.count(), 1))
    return SecretModel([r.text for r in texts.sample(share, seed=3).limit(fit_rows).collect()], known_words(docs, text_col))


def _findings(model: SecretModel):
    @F.pandas_udf("array<struct<start:int,length:int,chance:double>>")
    def find(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "length": n, "chance": p} for a, n, p in row] for row in model.scan(texts, paths)],
                         dtype=object)

    return find


def _redact(model: SecretModel):
    @F.pandas_udf("string")
    def redact(texts: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for text, row in zip(texts, model.scan(texts, paths)):
            for start, length, chance in reversed(row):
                if chance >= model.threshold:
                    text = text[:start] + REDACTED + text[start + length:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return redact


def _may_hold(text: Column) -> Column:
    return F.coalesce(text.rlike(f"{CANDIDATE}|{NAMED}|{LOGIN}"), F.lit(False))


def _path(docs: DataFrame, path_col: str | None) -> Column:
    return F.col(path_col).cast("string") if path_col and path_col in docs.columns else F.lit("")


def secret_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source",
                    model: SecretModel | None = None) -> DataFrame:
    """Every candidate with the forest's verdict.

    Returns ``id_col``, ``start`` and ``length`` in characters, ``chance`` and
    ``is_secret``. Null and empty texts, and an empty table, have no findings;
    a null or missing path counts as empty. Repeated rows repeat their findings.
    """
    model = model or train(docs, text_col)
    held = docs.where(_may_hold(F.col(text_col))).select(
        F.col(id_col).alias("id"), _findings(model)(F.col(text_col), _path(docs, path_col)).alias("found"))
    return held.select(F.col("id").alias(id_col), F.inline("found")).withColumn("is_secret", F.col("chance") >= model.threshold)


def without_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source",
                    model: SecretModel | None = None) -> DataFrame:
    """All documents and columns, with each secret in the text replaced by a mark."""
    model = model or train(docs, text_col)
    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(_may_hold(text), _redact(model)(text, _path(docs, path_col))).otherwise(text))

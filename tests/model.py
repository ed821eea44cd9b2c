"""A plain-Python model of the post analytics, used as the brute-force check.

Everything here works on Python lists of dicts read with pyarrow, record by
record, following the written definitions of each result directly.  It is
slow and simple on purpose: the Spark jobs must agree with it.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

WS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                               *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
_WS_CLASS = re.escape(WS)
PUNCT = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~•â"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct_records(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def kind(value: bytes | None) -> str:
    if value is None:
        return "null"
    s = value.decode("utf-8")
    if s.strip(" \t\r\n") == "":
        return "empty"
    try:
        o = json.loads(s)
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"
    if "limit" in o:
        return "limit"
    if "delete" in o:
        return "delete"
    return "post"


def parse(value: bytes | None) -> dict:
    """created_at, text, hashtag_texts, hashtags, id, is_object of one value."""
    out = {"created_at": None, "text": None, "hashtag_texts": None, "hashtags": None,
           "id": None, "is_object": False}
    if value is None:
        return out
    try:
        o = json.loads(value.decode("utf-8"))
    except ValueError:
        return out
    if not isinstance(o, dict):
        return out
    out["is_object"] = True
    if isinstance(o.get("created_at"), str):
        out["created_at"] = o["created_at"]
    if isinstance(o.get("text"), str):
        out["text"] = o["text"]
    if isinstance(o.get("id"), int) and not isinstance(o.get("id"), bool):
        out["id"] = o["id"]
    ext = o.get("extended_tweet")
    if isinstance(ext, dict) and isinstance(ext.get("entities"), dict) \
            and isinstance(ext["entities"].get("hashtags"), list):
        texts = [h.get("text") if isinstance(h, dict) and isinstance(h.get("text"), str) else None
                 for h in ext["entities"]["hashtags"]]
        out["hashtag_texts"] = texts
        kept = [t for t in texts if t is not None]
        out["hashtags"] = kept or None
    return out


def posts(tables_dir: str) -> list[dict]:
    """One dict per record: partition, offset, timestamp, kind and the parsed fields."""
    out = []
    for r in distinct_records(load(tables_dir, "messages")):
        p = parse(r["value"])
        p.update(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                 kind=kind(r["value"]), value=r["value"])
        out.append(p)
    return out


# --- cleaning ------------------------------------------------------------------

def strip_links(t: str) -> str:
    t = re.sub(r"http[^%s]+" % _WS_CLASS, "", t)
    t = re.sub(r"bit.ly/[^%s]+" % _WS_CLASS, "", t)
    return t.strip("[link]")


def strip_mentions(t: str) -> str:
    t = re.sub(r"RT[%s]@[A-Za-z][A-Za-z0-9_-]+" % _WS_CLASS, "", t)
    return re.sub(r"@[A-Za-z][A-Za-z0-9_-]+", "", t)


def strip_punctuation(t: str) -> str:
    return re.sub("[" + re.escape(PUNCT) + "]+", " ", t)


def strip_numbers(t: str) -> str:
    return re.sub("[0-9]+", "", t)


def strip_hashtags(t: str) -> str:
    return re.sub(r"#[A-Za-z][A-Za-z0-9_-]+", "", t)


def clean(t: str) -> str:
    return strip_numbers(strip_punctuation(strip_mentions(strip_links(t))))


def shrink(t: str) -> str:
    return re.sub("[%s]+" % _WS_CLASS, " ", t).strip(WS)


def tokenize(t: str) -> list[str]:
    return re.findall("[^%s]+" % _WS_CLASS, t)


def is_letter(ch: str) -> bool:
    return unicodedata.category(ch).startswith("L")


def normalize(tokens: list[str]) -> list[str]:
    out = []
    for tok in tokens:
        s = "".join(ch for ch in tok if is_letter(ch))
        if s:
            out.append(s)
    return out


def letter_runs(t: str) -> list[str]:
    out, cur = [], []
    for ch in t:
        if is_letter(ch):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def remove_stop(tokens: list[str], stop: set[str]) -> list[str]:
    return [t for t in tokens if t.lower() not in stop]


# --- Porter (1980) ---------------------------------------------------------------

def _cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _m(stem: str) -> int:
    forms = "".join("C" if _cons(stem, i) else "V" for i in range(len(stem)))
    return forms.count("VC")


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double_c(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _cons(w, n - 3) and not _cons(w, n - 2) and _cons(w, n - 1)
            and w[-1] not in "wxy")


def porter(w: str) -> str:
    if len(w) <= 2:
        return w
    # 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # 1b
    fix = None
    if w.endswith("eed"):
        if _m(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        fix = w[:-2]
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        fix = w[:-3]
    if fix is not None:
        w = fix
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_c(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _m(w) == 1 and _cvc(w):
            w += "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"

    def rules(w: str, table: list[tuple[str, str]], min_m: int, ion: bool = False) -> str:
        best = None
        for suf, rep in table:
            if w.endswith(suf) and (best is None or len(suf) > len(best[0])):
                best = (suf, rep)
        if best is None:
            return w
        stem = w[: len(w) - len(best[0])]
        if _m(stem) >= min_m and (not (ion and best[0] == "ion") or stem.endswith(("s", "t"))):
            return stem + best[1]
        return w

    w = rules(w, [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
                  ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
                  ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
                  ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
                  ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")], 1)
    w = rules(w, [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
                  ("ical", "ic"), ("ful", ""), ("ness", "")], 1)
    w = rules(w, [(s, "") for s in ["al", "ance", "ence", "er", "ic", "able", "ible", "ant",
                                    "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti",
                                    "ous", "ive", "ize"]], 2, ion=True)
    # 5
    if w.endswith("e"):
        m = _m(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("ll") and _m(w) > 1:
        w = w[:-1]
    return w


def prepare(text: str, stop: set[str]) -> list[str]:
    toks = remove_stop(normalize(tokenize(shrink(clean(text)))), stop)
    return [porter(t.lower()) for t in toks]


# --- sentiment -----------------------------------------------------------------

def lexicon(tables_dir: str) -> dict:
    return {r["term"]: r for r in load(tables_dir, "lexicon")}


def scores(text: str | None, lex: dict) -> tuple[float | None, float | None]:
    if text is None:
        return None, None
    toks = letter_runs(text.lower())
    pols, subs = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e["kind"] != "word":
            continue
        prev = lex.get(toks[i - 1]) if i >= 1 else None
        prev2 = lex.get(toks[i - 2]) if i >= 2 else None
        mult = prev["factor"] if prev is not None and prev["kind"] == "intensifier" else 1.0
        if e["polarity"] is not None:
            p = max(-1.0, min(1.0, e["polarity"] * mult))
            if prev is not None and prev["kind"] == "negator":
                p *= prev["factor"]
            elif prev is not None and prev["kind"] == "intensifier" and prev2 is not None \
                    and prev2["kind"] == "negator":
                p *= prev2["factor"]
            pols.append(p)
        if e["subjectivity"] is not None:
            subs.append(max(0.0, min(1.0, e["subjectivity"] * mult)))

    def mean(xs):
        return sum(xs) / len(xs) if xs else 0.0

    return mean(pols), mean(subs)


def window_start(ts: datetime, seconds: int) -> datetime:
    micros = (ts - EPOCH) // timedelta(microseconds=1)
    size = seconds * 1_000_000
    return EPOCH + timedelta(microseconds=(micros // size) * size)


def hashtag_sentiment(tables_dir: str, seconds: int = 5) -> dict:
    lex = lexicon(tables_dir)
    acc: dict = defaultdict(list)
    for p in posts(tables_dir):
        if None in (p["timestamp"], p["created_at"], p["text"], p["hashtags"]):
            continue
        pol, _ = scores(clean(p["text"]), lex)
        ws = window_start(p["timestamp"], seconds)
        for h in p["hashtags"]:
            acc[(ws, h)].append(pol)
    return {k: (sum(v) / len(v), len(v)) for k, v in acc.items()}


def term_matches(text: str, terms: list[str]) -> list[str]:
    low = text.lower()
    out = []
    for term in terms:
        t = term.lower()
        start = 0
        while True:
            i = low.find(t, start)
            if i < 0:
                break
            before = low[i - 1] if i > 0 else None
            after = low[i + len(t)] if i + len(t) < len(low) else None
            ok = all(c is None or not (c.isalnum() or c == "_") for c in (before, after))
            if ok:
                out.append(term)
                break
            start = i + 1
    return out


def vocabulary(docs: list[list[str]], size: int = 500, min_df: int = 3) -> list[tuple]:
    tf, df = Counter(), Counter()
    for d in docs:
        tf.update(d)
        df.update(set(d))
    kept = [(t, tf[t], df[t]) for t in tf if df[t] >= min_df]
    kept.sort(key=lambda x: (-x[1], x[0]))
    return kept[:size]


def isclose(a: float | None, b: float | None, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)

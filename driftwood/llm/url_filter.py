"""Judge web addresses by host and path rules with a bit-parallel wildcard automaton.

All rules are globs over one canonical form of an address, and all of them are
matched at once.  The states of every glob sit side by side in a row of 64-bit
words; one character of the address moves all of them with a shift, two masks
and an "or".  Numpy does this for a whole batch of addresses per step, so the
cost depends on the length of an address, not on the number of rules that fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.words import text_blocks, text_bytes
from driftwood.session import read_table, ship_code_with_tasks

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path rules: (verdict, host followed by the start of the path).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Hosts blocked where no rule fits: spam, pills, betting, adult and tracking sites.
BLOCKED_HOSTS = ("*spam*", "*pills*", "*casino*", "*bets*", "*adult*", "*porn*", "*ads-track*")

RESULT = "page_id long, host string, path string, rule string, verdict string"


class Automaton(NamedTuple):
    """Masks of all globs.  ``advance[c]`` and ``stay[c]`` hold the states that byte
    ``c`` moves on or lets wait; each is a row of 64-bit words."""

    advance: np.ndarray
    stay: np.ndarray
    begin: np.ndarray
    accept: np.ndarray


def compile_globs(globs: Sequence[str]) -> Automaton:
    """Build the masks for ``globs``, each of which must match a whole address.

    ``*`` stands for any run of bytes; before a glob's first slash it stays within
    the host.  Every other byte stands for itself.
    """
    literals = [glob.encode().replace(b"*", b"") for glob in globs]
    first = np.cumsum([0] + [len(text) + 1 for text in literals])
    words = int(first[-1]) // 64 + 1
    advance, stay = np.zeros((2, 256, words), np.uint64)
    begin = np.zeros(words, np.uint64)
    for glob, state in zip(globs, first.tolist()):
        begin[state // 64] |= np.uint64(1 << state % 64)
        in_host = True
        for byte in glob.encode():
            bit = np.uint64(1 << state % 64)
            if byte == ord("*"):
                loops = np.arange(256) != ord("/") if in_host else np.ones(256, bool)
                stay[loops, state // 64] |= bit
            else:
                in_host &= byte != ord("/")
                advance[byte, state // 64] |= bit
                state += 1
    return Automaton(advance, stay, begin, first[1:] - 1)


def match_globs(globs: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which globs match which texts: a boolean row per text, a column per glob."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][longest_first], lengths[longest_first]
    states = np.tile(globs.begin, (len(lengths), 1))
    for position in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -position, side="left"))
        byte = data[begins[:active] + position]
        now = states[:active]
        moved = now & globs.advance[byte]
        shifted = moved << np.uint64(1)
        shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
        states[:active] = shifted | (now & globs.stay[byte])
    found = np.empty((len(lengths), len(globs.accept)), bool)
    found[longest_first] = states[:, globs.accept // 64] >> (globs.accept % 64).astype(np.uint64) & np.uint64(1)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               blocked_hosts: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Return host, path, fitting rule and verdict for every row's ``url``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends
    before ``?`` or ``#``.  A rule fits its host and all subdomains where the path
    starts with the rule's path; the longest fitting rule decides.  Where none
    fits, ``rule`` is null and the address is blocked if its host matches one of
    ``blocked_hosts``, else allowed.

    Null addresses and those without ``://`` have an empty host and path, fit no
    rule and are allowed.  Repeated rows are judged each; other columns of
    ``pages`` are not read.
    """
    ship_code_with_tasks()
    rules = sorted(rules, key=lambda rule: -len(rule[1]))
    globs = compile_globs([f"*.{text}*" for _, text in rules]
                          + [f".{host}{rest}" for host in blocked_hosts for rest in ("", "/*")])
    names = np.array([text for _, text in rules] + [None], object)
    verdicts = np.array([verdict for verdict, _ in rules], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "address"):
            found = match_globs(globs, *text_bytes(batch.column("address")))
            fits = found[:, :len(rules)]
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules))
            otherwise = np.where(found[:, len(rules):].any(axis=1), "block", "allow").astype(object)
            verdict = np.where(best < len(rules), np.append(verdicts, None)[best], otherwise)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"),
                 pa.array(names[best], pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return (pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
            .withColumn("address", F.concat(F.lit("."), "host", "path"))
            .mapInArrow(judge, RESULT))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    return judge_urls(read_table(spark, tables, "pages"))

"""Line-first cleaning: judge every line, drop failing lines, then judge what is left.

A line fails when it looks like navigation (items between separators), lacks the
punctuation of prose (no sentence ends in it, or marks stuck to most of its words), or consists of
boilerplate phrases to a fair part. Scripts without sentence marks need none, and program code is
not held to the punctuation of prose. A document is rejected when its failing lines hold too many of its words,
when it is very short, or when much of it repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yearpanel.llm.corpora import SPACES, per_text, split_words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Marks that stand between the items of a menu.
SEPARATORS = "|›»•·"
#: A mark that ends a sentence: a Western one before white space or a closing mark, or one of another script.
SENTENCE_END = re.compile(r"[.!?:;](?=[\s\"')\]}”’»]|$)|[…।॥؟۔։።፧፨።༎།။៕។᠃。！？｡．]")
#: Letters of scripts that write sentences without marks: Thai and Lao.
UNMARKED = re.compile("[\u0e01-\u0eff]")
#: What lines of program code have and prose rarely has: a closing brace or semicolon, a block's head,
#: an assignment, a call, an import, a comment or a shell variable.
CODE_LINE = re.compile(
    r"[{};]\s*$|^\s*[)\]]+[,;]?\s*$|^\s*(?:def|class|if|elif|for|while|with|else|try|except|finally)\b.*:\s*$"
    r"|^[\s\w.\[\]\"':*&]*[\w\])\"']\s?(?:[-+*/%|&^:]?=)\s?[\w\"'(\[{&*-]|^\s*(?:return |await )?[\w.]+\([^)]*\)?,?$"
    r"|^\s*(?:import [\w.]+$|from [\w.]+ import |#include\b|return\b[^.]*$|//|/\*|\*/|#!|# )"
    r"|\$[A-Za-z_({]|;\s*(?:do|then)$|^\s*(?:done|fi|esac|end)$"
)
#: Phrases of page furniture: cookie and consent notes, legal footers, sign-up and sharing prompts.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "add to cart", "all rights reserved", "already have an account",
    "back to top", "by continuing to use this site", "click here", "cookie policy", "cookie settings",
    "create an account", "enable javascript", "follow us on", "forgot your password", "javascript is disabled",
    "leave a comment", "log in to", "lorem ipsum", "manage preferences", "powered by wordpress", "privacy policy",
    "read more", "share on facebook", "share on twitter", "share this", "sign up for our newsletter", "skip to content",
    "skip to main content", "subscribe to our newsletter", "terms and conditions", "terms of service", "terms of use",
    "use of cookies", "we use cookies", "your email address will not be published",
    # German
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "newsletter abonnieren", "wir verwenden cookies",
    # French
    "accepter les cookies", "mentions légales", "politique de confidentialité", "tous droits réservés",
    # Spanish
    "aceptar cookies", "aviso legal", "política de privacidad", "todos los derechos reservados", "utilizamos cookies",
    # Italian and Portuguese
    "informativa sulla privacy", "tutti i diritti riservati", "política de privacidade", "todos os direitos reservados",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line and document verdicts, as shares of words.

    The share of boilerplate is one of characters, so that it also suits scripts without spaces.
    """

    max_separators: float = 0.2
    max_symbols: float = 0.5
    max_exclamations: float = 0.5
    max_boilerplate: float = 0.1
    max_lost_words: float = 0.5
    min_words: int = 10
    max_repeated: float = 0.2


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def line_fails(line: str, n_words: int, rules: LineRules, marks: str) -> bool:
    """Whether a line with ``n_words`` words (at least one) breaks a rule on its punctuation.

    ``marks`` are the separators, symbols and exclamation marks that the whole text has.
    """
    counts = {mark: line.count(mark) for mark in marks}
    return (
        sum(counts.get(mark, 0) for mark in SEPARATORS) > rules.max_separators * n_words
        or sum(counts.get(mark, 0) for mark in SYMBOLS) > rules.max_symbols * n_words
        or counts.get("!", 0) > max(1, rules.max_exclamations * n_words)
        or SENTENCE_END.search(line) is None and 2 * len(UNMARKED.findall(line)) < len(line.strip())
    )


def is_code(lines: list[str]) -> bool:
    """Whether most of the lines, and at least three, look like program code."""
    return sum(CODE_LINE.search(line) is not None for line in lines) >= max(3, len(lines) / 2)


def judge(text: str | None, rules: LineRules) -> tuple:
    """All columns of ``apply_line_rules`` for one text."""
    text = text or ""
    words = split_words(text)
    lines = text.split("\n")
    full = [(line, n) for line in lines if (n := len(line.encode().split()))]
    marks = "".join(mark for mark in {*SEPARATORS, *SYMBOLS, "!"} if mark in text)
    failing = {line for line, n in full if line_fails(line, n, rules, marks)}
    if failing and is_code([line for line, _ in full]):
        failing.clear()
    lowered = text.lower()
    if phrases := [phrase for phrase in BOILERPLATE if phrase in lowered]:
        failing |= {
            line for line, _ in full
            if sum(line.lower().count(p) * len(p) for p in phrases) > rules.max_boilerplate * len(line.strip())
        }
    lost = sum(n for line, n in full if line in failing)
    repeated = repeated_words(words)
    base_failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(full) - len({line for line, _ in full}),
        repeated,
        lost,
        base_failed,
        not base_failed and lost <= rules.max_lost_words * len(words),
        "\n".join(line for line in lines if line not in failing) if failing else text,
    )


def apply_line_rules(
    docs: DataFrame, columns: list[str], rules: LineRules | None = None
) -> DataFrame:
    """One row per document: the carried ``columns``, its measures, verdict and clean text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_words, base_failed,
    kept and clean_text (the text without failing lines). A null or empty text has no words, so
    it fails. Repeated rows get the same verdict each.
    """
    rules = rules or LineRules()
    return per_text(
        docs,
        columns,
        lambda text: judge(text, rules),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "lost_words long, base_failed boolean, kept boolean, clean_text string",
    )

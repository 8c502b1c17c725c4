"""The original Porter (1980) suffix-stripping stemmer as Spark Column expressions.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980, in the
form of the widely used Snowball ``porter`` stemmer (not Porter2):

* Step 2 maps ``abli`` to ``able`` and has no ``bli`` or ``logi`` rule.
* Short words are not exempt: ``us`` gives ``u``.
* Step 1b undoubles only ``bb dd ff gg mm nn pp rr tt``.
* Vowels are ``a e i o u`` and ``y``, except that ``y`` at the start of a word
  or after a vowel is a consonant.  Every other character (digits, ``_``,
  ``#``, white space) is a consonant.

The stemmer is a series of array ``transform`` stages, one per step.  Each
stage first tests the word with cheap byte comparisons (does it end in ``s``,
``ed``, a Step 2-4 suffix ...) and runs its ``regexp_replace`` chain only when
the step can apply; inside a stage every expression names its input once.  It
stays JVM-side, needs no Python worker and works the same on batch and
streaming DataFrames.  Patterns use Java regex features (lookaround,
in-pattern back-references) and anchor with ``\\z`` so a trailing newline is
part of the word.

Conventions inside the chain:

* A consonant ``y`` is written ``Y`` while stemming and restored at the end.
* ``m > 0`` for a stem means it contains a vowel followed by a consonant,
  ``m > 1`` that it does so twice.
* Each step applies only to its longest matching suffix: a shorter one is not
  tried when the longest fails its condition.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_V = "[aeiouy]"
_C = "[^aeiouy]"
_M1 = f"{_V}{_C}"  # one vowel-consonant sequence: m > 0
_M2 = f"{_V}{_C}.*{_V}{_C}"  # two of them: m > 1

_MARK = "\u0001"  # marks a word whose Step 1b suffix was removed

# Step 2 suffixes and replacements (m > 0), as the algorithm lists them.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]

# Step 3 suffixes and replacements (m > 0).
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes removed when m > 1; "ion" also needs an s or t before it.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _backwards(suffix: str, longer: Iterable[str], cut: int, condition: str) -> str:
    """Regex for the last ``cut`` letters of ``suffix``, for words written backwards.

    The rest of the suffix must follow and then a stem that meets ``condition``,
    unless the word ends in a longer suffix of the same step.
    """
    others = "".join(f"(?!{t[:-len(suffix)][::-1]})" for t in longer if t != suffix and t.endswith(suffix))
    return f"{suffix[::-1][:cut]}(?={suffix[::-1][cut:]}{others}{condition})"


def _mapped_step(w: Column, rules: list[tuple[str, str]]) -> Column:
    """Replace the longest suffix of ``rules`` by its replacement when m > 0, in a word written backwards.

    Most replacements are the beginning of their suffix, at most with an ``e``,
    so rules that put the same letters in place of what they cut share one regex.
    Those that only cut come last, as what they leave may look like another suffix.
    """
    by_end: dict[str, list[str]] = {}
    for suffix, replacement in rules:
        kept = len(commonprefix([suffix, replacement]))
        by_end.setdefault(replacement[kept:], []).append(
            _backwards(suffix, [s for s, _ in rules], len(suffix) - kept, f".*?{_C}{_V}"))
    for end in sorted(by_end, reverse=True):
        w = F.regexp_replace(w, f"(?s)^(?:{'|'.join(by_end[end])})", end[::-1])
    return w


def _minimal_suffixes(suffixes) -> list[str]:
    """Suffixes not ending in another listed suffix: ending in any listed one means ending in one of these."""
    unique = set(suffixes)
    return sorted(s for s in unique if not any(t != s and s.endswith(t) for t in unique))


# A word can change in Steps 2 to 4 only if it ends in one of these.
_STEP234_ENDINGS = _minimal_suffixes(
    [s for s, _ in STEP2_RULES] + [s for s, _ in STEP3_RULES] + STEP4_SUFFIXES
)


def _ends_with_any(w: Column, endings) -> Column:
    cond = None
    for e in endings:
        c = w.endswith(e)
        cond = c if cond is None else (cond | c)
    return cond


def _mark_y(w: Column) -> Column:
    """Consonant y (at the start, or after a vowel) becomes Y."""
    r = F.regexp_replace
    return F.when(w.contains("y"), r(r(w, "^y", "Y"), "([aeiouy])y", "$1Y")).otherwise(w)


def _step1a(w: Column) -> Column:
    """sses -> ss, ies -> i, ss -> ss, s -> (nothing)."""
    return F.when(w.endswith("s"), F.regexp_replace(w, "(?:(ss|i)es|(^|[^s])s)\\z", "$1$2")).otherwise(w)


def _step1b(w: Column) -> Column:
    """(m > 0) eed -> ee; (stem has a vowel) ed, ing -> (nothing), then repair."""
    r = F.regexp_replace
    x = r(w, f"(?s)^(.*{_M1}.*)eed\\z", "$1ee")
    x = r(x, f"(?s)^(.*{_V}.*)(?:(?<!e)ed|ing)\\z", f"$1{_MARK}")
    x = r(x, f"(at|bl|iz){_MARK}\\z", "$1e")
    x = r(x, f"([bdfgmnprt])\\1{_MARK}\\z", "$1")
    x = r(x, f"^({_C}+{_V}[^aeiouywxY]){_MARK}\\z", "$1e")
    x = F.translate(x, _MARK, "")
    return F.when(w.endswith("ed") | w.endswith("ing"), x).otherwise(w)


def _step1c(w: Column) -> Column:
    """(stem has a vowel) y -> i."""
    x = F.regexp_replace(w, f"(?s)^(.*{_V}.*)[yY]\\z", "$1i")
    return F.when(w.endswith("y") | w.endswith("Y"), x).otherwise(w)


def _steps234(w: Column) -> Column:
    """Steps 2 and 3 (mapped suffixes, m > 0) and Step 4 (m > 1 removals).

    The word is turned round for them, so that each regex starts at the suffix.
    """
    x = _mapped_step(_mapped_step(F.reverse(w), STEP2_RULES), STEP3_RULES)
    removable = "|".join(
        _backwards(s, STEP4_SUFFIXES, len(s), ("(?=[st])" if s == "ion" else "") + f".*?{_C}{_V}.*?{_C}{_V}")
        for s in STEP4_SUFFIXES)
    x = F.reverse(F.regexp_replace(x, f"(?s)^(?:{removable})", ""))
    return F.when(_ends_with_any(w, _STEP234_ENDINGS), x).otherwise(w)


def _step5a(w: Column) -> Column:
    """e -> (nothing) when m > 1, or when m = 1 and the stem is not *cvc."""
    x = F.regexp_replace(
        w,
        f"(?s)^(?:(?=.*{_M2}.*e\\z)|(?=.*{_M1}.*e\\z)(?!.*{_C}{_V}[^aeiouywxY]e\\z))(.*)e\\z",
        "$1",
    )
    return F.when(w.endswith("e"), x).otherwise(w)


def _step5b(w: Column) -> Column:
    """(m > 1) ll -> l; then consonant Y goes back to y."""
    x = F.regexp_replace(w, f"(?s)^(.*{_M2}.*)l\\z", "$1")
    return F.translate(F.when(w.endswith("ll"), x).otherwise(w), "Y", "y")


# Each stage is its own array transform, so the guard of a stage tests a value
# computed once by the stage before, and most words skip most regexes.
_STAGES = [_mark_y, _step1a, _step1b, _step1c, _steps234, _step5a, _step5b]


def stem_tokens(tokens: Column) -> Column:
    """Porter-stem every element of an array of lower-case tokens, keeping length and order."""
    for stage in _STAGES:
        tokens = F.transform(tokens, stage)
    return tokens


TOKENS_COLUMN = "_tokens"
_STEMMER_BY_CONTEXT: dict[str, Column] = {}


def stem_tokens_column() -> Column:
    """``stem_tokens`` of the column named ``TOKENS_COLUMN``, built once per Spark application.

    The staged stemmer takes hundreds of calls to the JVM to build; jobs that
    first project their tokens into ``TOKENS_COLUMN`` reuse one Column.
    """
    app = SparkContext.getOrCreate().applicationId
    column = _STEMMER_BY_CONTEXT.get(app)
    if column is None:
        column = stem_tokens(F.col(TOKENS_COLUMN))
        _STEMMER_BY_CONTEXT.clear()
        _STEMMER_BY_CONTEXT[app] = column
    return column


def porter_stem(word: Column) -> Column:
    """Porter-stem one lower-case token."""
    return F.element_at(stem_tokens(F.array(word)), 1)

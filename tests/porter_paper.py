"""A plain procedural Porter (1980) stemmer, used only to check the Spark version.

Written step by step from the published rules, with measure m computed on the
current stem each time.  Vowels are a e i o u, and y unless it starts the word
or follows a vowel; everything else (digits, '_', '#', white space) counts as
a consonant.  Step 1b undoubles only b d f g m n p r t, Step 2 has 'abli' and
no 'bli' or 'logi' rule, and short words are not exempt.
"""

from __future__ import annotations


def _consonant_flags(word: str) -> list[bool]:
    flags = []
    for i, ch in enumerate(word):
        if ch in "aeiou":
            flags.append(False)
        elif ch == "y":
            flags.append(i == 0 or not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(stem: str, flags: list[bool]) -> int:
    f = flags[: len(stem)]
    m, i, n = 0, 0, len(f)
    while i < n and f[i]:
        i += 1
    while i < n:
        while i < n and not f[i]:
            i += 1
        if i >= n:
            break
        while i < n and f[i]:
            i += 1
        m += 1
    return m


def _has_vowel(stem: str, flags: list[bool]) -> bool:
    return any(not c for c in flags[: len(stem)])


class _Word:
    def __init__(self, word: str):
        self.w = word
        self.flags = _consonant_flags(word)

    def set(self, word: str):
        # Keep the consonant status of unchanged leading characters, as the
        # marked-y form does; new characters are classified afresh.
        keep = 0
        while keep < min(len(word), len(self.w)) and word[keep] == self.w[keep]:
            keep += 1
        flags = self.flags[:keep]
        for i in range(keep, len(word)):
            ch = word[i]
            if ch in "aeiou":
                flags.append(False)
            elif ch == "y":
                flags.append(i == 0 or not flags[i - 1])
            else:
                flags.append(True)
        self.w, self.flags = word, flags

    def m(self, stem_len: int) -> int:
        return _measure(self.w[:stem_len], self.flags)

    def vowel(self, stem_len: int) -> bool:
        return _has_vowel(self.w[:stem_len], self.flags)

    def cvc(self, stem_len: int) -> bool:
        n = stem_len
        if n < 3:
            return False
        f = self.flags
        last = self.w[n - 1]
        consonant_y = last == "y" and f[n - 1]
        return f[n - 3] and not f[n - 2] and f[n - 1] and last not in "wx" and not consonant_y


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


STEP2 = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize",
    "abli": "able", "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous",
    "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive",
    "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
}
STEP3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def stem(word: str) -> str:
    w = _Word(word)

    # Step 1a
    s = _longest(w.w, ["sses", "ies", "ss", "s"])
    if s == "sses":
        w.set(w.w[:-2])
    elif s == "ies":
        w.set(w.w[:-2])
    elif s == "s":
        w.set(w.w[:-1])

    # Step 1b
    s = _longest(w.w, ["eed", "ed", "ing"])
    if s == "eed":
        if w.m(len(w.w) - 3) > 0:
            w.set(w.w[:-1])
    elif s in ("ed", "ing"):
        n = len(w.w) - len(s)
        if w.vowel(n):
            w.set(w.w[:n])
            if w.w.endswith(("at", "bl", "iz")):
                w.set(w.w + "e")
            elif len(w.w) >= 2 and w.w[-1] == w.w[-2] and w.w[-1] in "bdfgmnprt":
                w.set(w.w[:-1])
            elif w.m(len(w.w)) == 1 and w.cvc(len(w.w)):
                w.set(w.w + "e")

    # Step 1c
    if w.w.endswith("y") and w.vowel(len(w.w) - 1):
        w.set(w.w[:-1] + "i")

    # Step 2
    s = _longest(w.w, STEP2)
    if s and w.m(len(w.w) - len(s)) > 0:
        w.set(w.w[: len(w.w) - len(s)] + STEP2[s])

    # Step 3
    s = _longest(w.w, STEP3)
    if s and w.m(len(w.w) - len(s)) > 0:
        w.set(w.w[: len(w.w) - len(s)] + STEP3[s])

    # Step 4
    s = _longest(w.w, STEP4)
    if s:
        n = len(w.w) - len(s)
        if w.m(n) > 1 and (s != "ion" or (n > 0 and w.w[n - 1] in "st")):
            w.set(w.w[:n])

    # Step 5a
    if w.w.endswith("e"):
        n = len(w.w) - 1
        m = w.m(n)
        if m > 1 or (m == 1 and not w.cvc(n)):
            w.set(w.w[:n])

    # Step 5b
    if w.w.endswith("ll") and w.m(len(w.w) - 1) > 1:
        w.set(w.w[:-1])

    return w.w

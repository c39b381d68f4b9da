"""English Snowball (Porter2) stemmer for single words.

Spark has no stemmer, so the text jobs stem each *distinct* word once with this
function (through an Arrow-batched pandas UDF) and join the stems back; the
per-word Python is a small helper, never the corpus pass itself.

Follows the published Snowball English algorithm: regions R1/R2 are fixed
positions computed once, and each step matches its longest suffix before testing
the region condition.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
VALID_LI = frozenset("cdeghkmnrt")

# Whole-word exceptions checked before stemming: word -> stem (invariant words map to themselves).
EXCEPTIONS_1 = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}
# Words left unchanged once the plural and apostrophe suffixes are gone.
EXCEPTIONS_2 = frozenset(["inning", "outing", "canning", "herring", "earring",
                          "proceed", "exceed", "succeed"])
# Prefixes after which R1 starts.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP1B = ("eedly", "ingly", "edly", "eed", "ing", "ed")
STEP2 = (("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
         ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
         ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"),
         ("ousli", "ous"), ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"),
         ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"),
         ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""))
STEP3 = (("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
         ("iciti", "ic"), ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""))
STEP4 = ("ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
         "iti", "ous", "ive", "ize", "ion", "al", "er", "ic")


def _is_v(ch: str) -> bool:
    return ch in VOWELS


def _regions(w: str) -> tuple[int, int]:
    n = len(w)

    def after_vc(start: int) -> int:
        i = start
        while i < n and not _is_v(w[i]):
            i += 1
        while i < n and _is_v(w[i]):
            i += 1
        if i >= n:
            return n
        return i + 1

    p1 = n
    for pre in R1_PREFIXES:
        if w.startswith(pre):
            p1 = len(pre)
            break
    else:
        # gopast a vowel, then gopast a non-vowel
        i = 0
        while i < n and not _is_v(w[i]):
            i += 1
        if i < n:
            i += 1
            while i < n and _is_v(w[i]):
                i += 1
            p1 = i + 1 if i < n else n
        else:
            return n, n
    if p1 >= n:
        return p1, n
    # p2: the same search, starting at p1
    i = p1
    while i < n and not _is_v(w[i]):
        i += 1
    if i >= n:
        return p1, n
    i += 1
    while i < n and _is_v(w[i]):
        i += 1
    p2 = i + 1 if i < n else n
    return p1, p2


def _short_syllable_at_end(w: str) -> bool:
    """Snowball ``shortv`` at the end of ``w``."""
    n = len(w)
    if n >= 3 and not _is_v(w[-1]) and w[-1] not in "wxY" and _is_v(w[-2]) and not _is_v(w[-3]):
        return True
    return n == 2 and _is_v(w[0]) and not _is_v(w[1])


def stem(word: str) -> str:
    """Stem one lower-case word."""
    if word in EXCEPTIONS_1:
        return EXCEPTIONS_1[word]
    if len(word) < 3:
        return word
    w = word[1:] if word.startswith("'") else word
    if not w:
        return w
    # y at the start or after a vowel is a consonant, marked Y
    chars = list(w)
    if chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in VOWELS:
            chars[i] = "Y"
    w = "".join(chars)
    p1, p2 = _regions(w)

    # Step 0: apostrophe suffixes
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break

    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-2] if len(w) - 3 >= 2 else w[:-1]
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if any(_is_v(c) for c in w[:-2]):
            w = w[:-1]

    if w in EXCEPTIONS_2:
        return w.replace("Y", "y")

    # Step 1b
    for suf in STEP1B:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if suf in ("eed", "eedly"):
                if start >= p1:
                    w = w[:start] + "ee"
            elif any(_is_v(c) for c in w[:start]):
                w = w[:start]
                if w.endswith(("at", "bl", "iz")):
                    w += "e"
                elif w.endswith(DOUBLES):
                    w = w[:-1]
                elif len(w) == p1 and _short_syllable_at_end(w):
                    w += "e"
            break

    # Step 1c
    if len(w) > 2 and w[-1] in "yY" and not _is_v(w[-2]):
        w = w[:-1] + "i"

    # Step 2
    for suf, rep in STEP2:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= p1:
                if suf == "ogi":
                    if start > 0 and w[start - 1] == "l":
                        w = w[:start] + rep
                elif suf == "li":
                    if start > 0 and w[start - 1] in VALID_LI:
                        w = w[:start]
                else:
                    w = w[:start] + rep
            break

    # Step 3
    for suf, rep in STEP3:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= p1:
                if suf == "ative":
                    if start >= p2:
                        w = w[:start]
                else:
                    w = w[:start] + rep
            break

    # Step 4
    for suf in STEP4:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start >= p2:
                if suf == "ion":
                    if start > 0 and w[start - 1] in "st":
                        w = w[:start]
                else:
                    w = w[:start]
            break

    # Step 5
    if w.endswith("e"):
        start = len(w) - 1
        if start >= p2 or (start >= p1 and not _short_syllable_at_end(w[:start])):
            w = w[:start]
    elif w.endswith("l"):
        start = len(w) - 1
        if start >= p2 and start > 0 and w[start - 1] == "l":
            w = w[:start]

    return w.replace("Y", "y")

"""The normal form of text in plain Python, for comparison."""

import string
import unicodedata

KEPT = set(string.ascii_lowercase + string.digits)


def normal_form(text):
    letters = (c for c in unicodedata.normalize("NFKD", (text or "").lower()) if not unicodedata.combining(c))
    return " ".join("".join(c if c in KEPT else " " for c in letters).split())

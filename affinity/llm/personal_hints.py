"""Names, postal addresses and phone numbers without country code, as candidates.

Each function yields ``(start, end, votes)`` of strings that at least one of four
labelers proposes.  A vote is 1 for, 2 against and 0 for none.  The word lists
cover English, French, German and Spanish.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

GIVEN_NAMES = frozenset("""
    James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony
    Steven Paul Andrew Joshua Kevin Brian George Edward Jason Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Sandra Ashley Emily
    Margaret Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Emma Olivia Sophie Alice Helen Jane
    Jean Pierre Michel Philippe Jacques François Nicolas Laurent Julien Antoine Marie Nathalie Isabelle Sylvie
    Catherine Françoise Camille Chloé Élise Hans Peter Wolfgang Klaus Jürgen Stefan Andreas Matthias Lukas Felix
    Anna Ursula Monika Petra Sabine Katharina Heike Johanna Greta José Juan Manuel Francisco Carlos Miguel Pedro
    Javier Alejandro Diego María Carmen Ana Isabel Lucía Pilar Teresa Elena Sofía Mohammed Ahmed Fatima Ali
    Wei Priya Raj Olga Ivan Dmitri Yuki Maria Jose Sofia Lucia""".split())

_CAPITAL = r"[A-ZÀ-ÖØ-Þ]"
_CAPITALISED = _CAPITAL + r"[\w'’-]++"
_NAME_WORD = rf"(?:{_CAPITAL}\.|{_CAPITALISED})"
_NAME = re.compile(rf"(?<!\w){_NAME_WORD}(?: (?:(?:de|del|la|van|von|der|di) ){{0,2}}{_NAME_WORD})*+")
_TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Professor Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split())
_NAME_CUE = re.compile(r"(?i)(?<!\w)(?:name(?: is|:| =)|signed(?: by|:|,)|sincerely,|regards,|dear|contact:?|attn:?|"
                       r"je m['’]appelle|nom:|ich heiße|me llamo|nombre:)\s{1,2}\Z")
_SENTENCE_START = re.compile(r"(?:\A|[.!?:\n][\"'”’»)]?\s*)\Z")

_STREET_WORDS = (r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Square|Place|"
                 r"Terrace|Crescent|Close)\b\.?")
_OF = r"(?:(?:de|du|des|la|le|les|los|las|del|el) |[ld]['’]){0,3}"
_STREET = re.compile(
    rf"(?<!\w)(?:[0-9]{{1,5}}[A-Za-z]?,? (?:(?:[NSEW]\.? )?(?:{_CAPITAL}[\w'’-]{{0,30}} ){{1,4}}?{_STREET_WORDS}"
    rf"|(?:bis |ter )?(?:rue|avenue|boulevard|place|chemin|allée|quai|impasse) {_OF}{_CAPITALISED}(?: {_CAPITALISED}){{0,3}})"
    rf"|(?:Calle|Avenida|Plaza|Paseo) {_OF}{_CAPITALISED}(?: {_CAPITALISED}){{0,3}},? [0-9]{{1,4}}\b"
    rf"|{_CAPITAL}[\w-]{{0,30}}?(?:straße|strasse|str\.|weg|platz|allee|gasse) [0-9]{{1,4}}[a-z]?\b)")
_TOWN = re.compile(rf",? (?:[0-9]{{4,5}} {_CAPITALISED}|{_CAPITALISED}(?: {_CAPITALISED}){{0,2}},? (?:[A-Z]{{2}} )?[0-9]{{5}}\b)"
                   rf"|, {_CAPITALISED}")
_ADDRESS_CUE = re.compile(r"(?i)(?<!\w)(?:address|adresse|anschrift|dirección|domicilio)(?: is|:| =)\s{1,2}|"
                          r"(?<!\w)(?:lives?|living|resid(?:es?|ing)) at ")
_ADDRESS_WORDS = ("address", "adresse", "anschrift", "dirección", "domicilio", "live at", "lives at", "living at",
                  "reside at", "resides at", "residing at")
_REST = re.compile(r"[^\n;.]{4,80}")

_LOCAL_PHONE = re.compile(r"(?<![\w.+/-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+")
_PHONE_CUE = re.compile(r"(?i)(?<!\w)(?:tel|phone|call|mobile|cell|fax|ring|text|whatsapp|téléphone|tél|appelez|portable|"
                        r"telefon|handy|anrufen|teléfono|móvil|llame)(?: me| us)?(?: number)?(?: at| on| is| au| al)?[.:]{0,2}\s{0,2}\Z")
_PHONE_LAYOUT = re.compile(
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{4}|0[0-9](?:[ .-]?[0-9]{2}){4}|"
    r"\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|[6-9][0-9]{2}(?: [0-9]{3}){2}|[6-9][0-9]{2}(?: [0-9]{2}){3}")
_NO_PHONE = re.compile(r"(?:1[0-9]|20)[0-9]{2}[ ./-].*|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}.*|[0-9]+(?:\.[0-9]+){3}|"
                       r"[1-9][0-9]{0,2}(?:([ .])[0-9]{3})(?:\1[0-9]{3})+")


def names(text: str) -> Iterator[tuple[int, int, tuple]]:
    """Capitalised words with a known given name, a title or an announcement."""
    for m in _NAME.finditer(text):
        start, end = m.span()
        words = m.group().split(" ")
        at = next((i for i, w in enumerate(words) if w in GIVEN_NAMES or w in _TITLES), None)
        before = text[max(0, start - 24):start]
        last = before.split()[-1:] if before[-1:].isspace() else []
        title = bool(last) and last[0].rstrip(".") in _TITLES
        cue = bool(last) and last[0][-1] not in ".!?" and _NAME_CUE.search(before) is not None
        if at is None and not (title or cue):
            continue
        if at and not (title or cue):
            start += sum(len(w) + 1 for w in words[:at])
            words = words[at:]
        if words[0] in _TITLES:
            start += len(words[0]) + 1
            words, title = words[1:], True
        if not words:
            continue
        opens = not (title or cue) and _SENTENCE_START.search(text[max(0, start - 4):start]) is not None
        yield start, end, (1 if words[0] in GIVEN_NAMES else 0, 1 if title else 0,
                           1 if cue else 2 if opens and len(words) == 1 else 0,
                           1 if 2 <= len(words) <= 5 else 2 if opens or len(words) > 5 else 0)


def addresses(text: str) -> Iterator[tuple[int, int, tuple]]:
    """Streets with a house number, and what is announced as an address."""
    done = 0
    found = [(*m.span(), True) for m in _STREET.finditer(text)]
    lower = text.lower()
    # Most texts have none of the words, which is found out faster than by the pattern.
    for m in _ADDRESS_CUE.finditer(text) if any(w in lower for w in _ADDRESS_WORDS) else ():
        rest = _REST.match(text, m.end())
        if rest and any(c.isdigit() for c in rest.group()):
            found.append((*rest.span(), False))
    for start, end, street in sorted(found, key=lambda f: (f[0], not f[2])):
        if start < done:
            continue
        town = _TOWN.match(text, end) if street else None
        end = done = town.end() if town else end
        cue = not street or any(m.end() == start for m in _ADDRESS_CUE.finditer(text, max(0, start - 24), start))
        number = text[start].isdigit() or text[end - 1].isdigit()
        yield start, end, (1 if street else 0, 1 if cue else 0, 1 if number or street else 2, 1 if town else 0)


def phones(text: str) -> Iterator[tuple[int, int, tuple]]:
    """Seven to twelve digits, parted as in a phone number or not at all."""
    for m in _LOCAL_PHONE.finditer(text):
        value, (start, end) = m.group(), m.span()
        n_digits = sum(c.isdigit() for c in value)
        if n_digits > 12:
            continue
        layout = _PHONE_LAYOUT.fullmatch(value)
        near = text[start - 1:start] + text[end:end + 1]
        yield start, end, (1 if _PHONE_CUE.search(text, max(0, start - 32), start) else 0,
                           1 if layout else 2 if _NO_PHONE.fullmatch(value) else 0,
                           2 if any(c.isalnum() or c in "$€£#=%_@" for c in near) else 0,
                           1 if value[0] in "(0" else 2 if value.isdigit() and n_digits not in (9, 10) else 0)

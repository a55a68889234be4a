"""Licence detection rules covering names, URLs, notices and characteristic sentences.

Patterns are matched against lower-case alphanumeric words joined by single spaces, so "GPL-2.0+"
becomes ``gpl 2 0`` and a URL becomes a sequence of words. A pattern must match whole words, and
every match must contain a word that starts with the rule's keyword.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. Without a ``label``, it marks a false positive and only suppresses others."""

    label: str | None
    keyword: str
    pattern: str
    priority: int


def _make_rules(
    priority: int, *signatures: tuple[str | None, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*signature, priority) for signature in signatures)


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives?)(?: works)?"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"
_SPDX = "spdx license identifier"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available) under(?: the terms of)?(?: the| an?)?"

# The four most common phrases, which are counted separately in reports.
CORE_PHRASES = _make_rules(
    50,
    ("gpl", "general public", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc by", "cc by"),
    ("mit", "mit licen", "mit license"),
)

_FALSE_POSITIVES = _make_rules(
    100,
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:gnu )?(?:[al]?gpl|{_GPL})(?: {_VERSION_PREFIX}[23])?",
    ),
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:mit|bsd|isc|apache)(?: {_LICENSE})?",
    ),
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:cc by(?: nc| sa| nd)*|creative commons)",
    ),
    (
        None,
        "public domain",
        "not (?:yet )?(?:placed |released )?in(?:to)? the public domain",
    ),
    (None, "public domain", "in the public domain names?"),
    (None, "cc by", r"\d+ cc by (?:mouth|injection|volume|weight)"),
    (None, "eula", "eula (?:biss|hall|texas)"),
)

_SPDX_TAGS = _make_rules(
    100,
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc-by", "spdx", rf"{_SPDX} cc by \d \d"),
    ("cc-by-sa", "spdx", rf"{_SPDX} cc by sa \d \d"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

_LICENSE_TEXTS = _make_rules(
    90,
    (
        "agpl-3.0",
        "remote network",
        f"remote network interaction use with the gnu {_GPL}",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic", "artistic", "some semblance of artistic control over the development"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of(?: \S+){1,24}? endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "fsfap",
        "royalty",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "licenses for most software are designed to take away your freedom",
    ),
    ("gpl-3.0", "copyleft", f"gnu {_GPL} is a free copyleft license for software"),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "deal with", "to deal with the software without restriction"),
    ("ofl", "font", "with reserved font names?"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

_LICENSE_URLS = _make_rules(
    80,
    ("agpl", "gnu org", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", rf"{_CC_URL} by \d \d"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("lgpl", "gnu org", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("mit", "opensource", f"{_OSI_URL} mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil org", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

_VERSIONED_NAMES = _make_rules(
    70,
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER} apache {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "licen", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-nd", "cc by", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general public", f"gnu {_GPL} {_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general public", f"gnu {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general public", f"gnu {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "general public",
        f"(?:gnu )?library {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("mit-0", "mit no", f"mit no attribution(?: {_LICENSE})?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
)

# The same licences and notices in German, French, Spanish, Italian, Portuguese and Dutch.
_TRANSLATIONS = _make_rules(
    65,
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "derechos", "reservados todos los derechos"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia|za|ça) apache"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|reconocimiento|atribución)",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d.utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:reconocimiento|atribución) no ?comercial",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "compartir",
        "creative commons (?:reconocimiento|atribución) compartir ?igual",
    ),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("etalab", "ouverte", "licence ouverte (?:etalab|open licence|version|v ?[12])"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("gpl", "lizenz", "allgemeinen? [öÖ]ffentlichen? gnu lizenz"),
    ("lal", "libre", "licence art libre"),
    ("mit", "mit lizenz", "unter (?:der|einer) mit lizenz"),
    ("mit", "licen", "licen(?:ce|cia|za|ça) mit"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:en el|de) dominio público"),
)

_LICENSE_NAMES = _make_rules(
    60,
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gnu )?(?:{_GPL}|gpl)"),
    ("apache", "apache", f"apache (?:software {_LICENSE}|licence)"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|{_LICENSED_UNDER}) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer", f"beer ?ware {_LICENSE}"),
    ("blueoak", "blue oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("cc-by", "commons", _CC),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    ("cpol", "project open", f"code project open {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:general public licence|public {_LICENSE}|gpl)"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}d?"),
    ("lal", "free art", f"free art {_LICENSE}"),
    ("lgpl", "general public", f"(?:gnu )?(?:lesser|library) (?:gnu )?{_GPL}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "mit",
        "licen",
        f"mit (?:licence|licen[cs]ed|style {_LICENSE})|(?:expat|x11) {_LICENSE}",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl-canada", "government", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("open-game", "open gam", f"open gam(?:e|ing) {_LICENSE}"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("openrail", "open", f"open ?rail(?: m)? {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|shield|strict|small business) {_LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl", "sun public", f"sun public {_LICENSE}"),
    ("sspl", "server side", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim licen", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

_RIGHTS_RESERVATIONS = _make_rules(
    40,
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    (
        "no-derivatives",
        "derivative",
        "no derivative works (?:are )?(?:allowed|permitted)",
    ),
    (
        "no-mining",
        "mining",
        "(?:no|prohibits?|including those for) text and data mining",
    ),
    (
        "no-mining",
        "train",
        "may not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-redistribution",
        "broadcast",
        "not be published broadcast rewritten or redistributed",
    ),
    (
        "no-redistribution",
        "reproduced",
        r"no part of this(?: \S+){1,3}? may be reproduced",
    ),
    (
        "no-redistribution",
        "prohibited",
        r"unauthori[sz]ed copying(?: \S+){0,9}? prohibited",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for|may not be used for) commercial (?:use|purposes)",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end user", f"end user {_LICENSE} agreement"),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
)

_MENTIONS = _make_rules(
    20,
    ("agpl", "agpl", "agpl"),
    ("cddl", "cddl", "cddl"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© ?(?:19|20)\d\d"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("crown-copyright", "crown", "crown copyright"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("odbl", "odbl", "odbl"),
    ("proprietary", "eula", "eula"),
    ("public-domain", "public domain", "(?:in|into|dedicated to) the public domain"),
)

RULES = (
    *CORE_PHRASES,
    *_FALSE_POSITIVES,
    *_SPDX_TAGS,
    *_LICENSE_TEXTS,
    *_LICENSE_URLS,
    *_VERSIONED_NAMES,
    *_TRANSLATIONS,
    *_LICENSE_NAMES,
    *_RIGHTS_RESERVATIONS,
    *_MENTIONS,
)

"""License detection rules, in order of precedence.

Patterns are regular expressions over lowercase words separated by single spaces, so "CC BY-SA 4.0" is
normalized to "cc by sa 4 0". They match whole words, spaces are always literal, and `#` is a wildcard for
any single word. Labels follow the SPDX identifiers, in lowercase.
"""

from collections.abc import Iterator
from dataclasses import dataclass

# Rule priorities, lowest first. When detections overlap, the more explicit statement takes precedence.
MENTION, NAME, VERSION, WORDING, DENIAL = range(1, 6)


@dataclass(frozen=True)
class Rule:
    """A pattern and the label it assigns, evaluated only on texts that contain all of its `keywords`.

    Keywords are space-separated, and `a|b` matches either word. A rule without a label is never reported
    and only suppresses overlapping detections.
    """

    label: str | None
    keywords: str
    pattern: str
    priority: int


_LICENSE = "licen[sc]e"
_LICENSE_KEYWORDS = "license|licence"
_VERSION_PREFIX = "(?:v|version |ver |v )?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_FDL = f"(?:gnu )?free documentation {_LICENSE}"
_FSF_CLAUSE = (
    f"(?:as published by the free software foundation )?(?:either )?{_VERSION_PREFIX}"
)
_OR_LATER_CLAUSE = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"

# Unversioned names of the four most common license families.
FAMILY_RULES = (
    Rule("gpl", "gnu general", "gnu general public license", NAME),
    Rule("apache", "apache license", "apache license", NAME),
    Rule("cc-by", "cc", "cc by", NAME),
    Rule("mit", "mit license", "mit license", NAME),
)

_NEGATION_PATTERNS = (
    (
        None,
        "licensed|released|distributed",
        "not (?:licensed|released|distributed) under (?:the |an? )?#",
    ),
    (
        None,
        "longer",
        "no longer (?:licensed|released|distributed|available) under (?:the |an? )?#",
    ),
    (
        None,
        "compatible|incompatible",
        "(?:in)?compatible with (?:the )?(?:gnu|[al]?gpl(?:v[23])?|apache|mit|bsd)",
    ),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "domain", "public domain (?:names?|registr(?:y|ar|ation))"),
    (None, "cc", "(?:[0-9]{2,4}|to and|sent a) cc by"),
)

# Phrases unique to a license's full text or standard notice.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE} you may obtain",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} v 2 0",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-pdm-1.0",
        "restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:u s|us|united states) government and is not subject to copyright",
    ),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE}",
    ),
    ("proprietary", "reproduced", "no part of this # may be (?:copied or )?reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:# ){0,8}prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "confidential",
        "(?:confidential and proprietary|proprietary and confidential) information of",
    ),
)

# Versioned license families, as (label, keywords, name pattern, versions).
_VERSIONED_LICENSES = (
    ("apache", "apache", f"apache (?:software |public )?{_LICENSE}", "1.0 1.1 2.0"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "1.0 1.1 2.0"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "1.0 1.1"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1.0 2.0"),
    ("cpl", f"common {_LICENSE_KEYWORDS}", f"common public {_LICENSE}", "1.0"),
    (
        "cpal",
        f"attribution {_LICENSE_KEYWORDS}",
        f"common public attribution {_LICENSE}",
        "1.0",
    ),
    (
        "cddl",
        f"development {_LICENSE_KEYWORDS}",
        f"common development and distribution {_LICENSE}",
        "1.0 1.1",
    ),
    (
        "eupl",
        f"european {_LICENSE_KEYWORDS}",
        f"european union public {_LICENSE}",
        "1.0 1.1 1.2",
    ),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}", "1.0 2.0"),
    ("afl", "academic", f"academic free {_LICENSE}", "1.2 2.0 2.1 3.0"),
    (
        "osl",
        f"software {_LICENSE_KEYWORDS}",
        f"open software {_LICENSE}",
        "1.0 2.0 2.1 3.0",
    ),
    ("ecl", "educational", f"educational community {_LICENSE}", "1.0 2.0"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "1.0 1.2 2.0"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "1.0"),
    ("spl", f"sun {_LICENSE_KEYWORDS}", f"sun public {_LICENSE}", "1.0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "1.1 1.5"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "1.2 1.3 1.3c"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "1.0 1.1"),
    ("php", "php", f"php {_LICENSE}", "3.0 3.01"),
    ("zpl", "zope", f"zope public {_LICENSE}", "1.1 2.0 2.1"),
    ("oldap", "openldap", f"openldap public {_LICENSE}", "2.7 2.8"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "1.0"),
    ("bsl", "boost", f"boost software {_LICENSE}", "1.0"),
    ("busl", f"business {_LICENSE_KEYWORDS}", f"business source {_LICENSE}", "1.1"),
    ("sspl", f"server {_LICENSE_KEYWORDS}", f"server side public {_LICENSE}", "1.0"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "2.0"),
    (
        "cecill",
        "cecill",
        f"cecill (?:free software )?{_LICENSE}(?: agreement)?",
        "1.1 2.0 2.1",
    ),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})", "1.0 2.0"),
    ("odbl", "database", f"open (?:data commons open )?database {_LICENSE}", "1.0"),
    ("ogl-uk", "government", f"open government {_LICENSE}", "1.0 2.0 3.0"),
    (
        "cdla-permissive",
        "community",
        f"community data {_LICENSE} agreement permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "community",
        f"community data {_LICENSE} agreement sharing",
        "1.0",
    ),
    ("etalab", "ouverte", "licence ouverte", "1.0 2.0"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung", "2.0"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "1.0 2.0"),
)

# GNU licenses, whose notices may include an "or later" clause, as (label, keywords, name pattern, versions).
_GNU_LICENSES = (
    ("agpl", "affero", _AGPL, "1.0 3.0"),
    ("lgpl", "lesser|library", _LGPL, "2.0 2.1 3.0"),
    ("gpl", f"general {_LICENSE_KEYWORDS}", _GPL, "1.0 2.0 3.0"),
    ("gfdl", "documentation", _FDL, "1.1 1.2 1.3"),
)

# Creative Commons licenses, matched by either their abbreviated or their full names.
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CREATIVE_COMMONS_PATTERNS = tuple(
    (
        f"cc-{code.replace(' ', '-')}",
        "cc|commons|creativecommons",
        f"(?:cc|creative commons|creativecommons org licenses) (?:{code}|{full_name})(?: {_LICENSE})?",
        "1.0 2.0 2.5 3.0 4.0",
    )
    for code, full_name in (
        ("by nc sa", f"attribution {_NC} {_SA}"),
        ("by nc nd", f"attribution {_NC} {_ND}"),
        ("by nc", f"attribution {_NC}"),
        ("by sa", f"attribution {_SA}"),
        ("by nd", f"attribution {_ND}"),
        ("by", "attribution"),
    )
)

# Short identifiers and URLs that identify the version unambiguously.
_IDENTIFIER_PATTERNS = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier|{_LICENSE}|under(?: the)?) apache v?2(?: 0)?|apache v?2(?: 0)? {_LICENSE}d?",
    ),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "spdx", "spdx license identifier mit"),
    (
        "mit-0",
        f"mit {_LICENSE_KEYWORDS}",
        f"mit no attribution|mit 0 {_LICENSE}|spdx license identifier mit 0",
    ),
    ("isc", "isc", "(?:opensource org licenses?|spdx license identifier) isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd 3 clause|(?:3|three) clause bsd)(?: {_LICENSE})?|(?:new|modified|revised) bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4|four) clause bsd)(?: {_LICENSE})?|original bsd {_LICENSE}",
    ),
    ("0bsd", "0bsd|bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl (?:{_VERSION_PREFIX}1 0|v10)"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1|scripts sil org ofl"),
    ("bsl-1.0", "boost|bsl", "boost org license 1 0|identifier bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl-1.0", "sspl", f"sspl {_VERSION_PREFIX}1(?: 0)?"),
    ("afl-3.0", "afl", f"afl {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "osl", f"osl {_VERSION_PREFIX}3 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    (
        "odbl-1.0",
        "odbl",
        f"odbl {_VERSION_PREFIX}1 0|opendatacommons org licenses odbl",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark(?: 1 0)?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
)

_NAME_PATTERNS = (
    (
        "mit",
        "mit licence|licensed|lizenz",
        "mit (?:licence|licensed)|unter der mit lizenz",
    ),
    (
        "mit",
        "mit licence|licencia|licenza|licença",
        "(?:licence|licencia|licenza|licença) mit",
    ),
    (
        "mit",
        "mit license|licensed|released",
        "license mit|(?:licensed|released) under mit",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?|licen(?:ce|cia) bsd|bsd lizenz"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python|psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("perl", "perl", "under the same terms as perl(?: 5)?(?: itself)?"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software )?(?:and document )?(?:notice and )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("qpl-1.0", f"q {_LICENSE_KEYWORDS}", f"q public {_LICENSE}"),
    ("ms-pl", "microsoft|ms", f"microsoft public {_LICENSE}|ms pl {_LICENSE}"),
    ("ms-rl", "microsoft|ms", f"microsoft reciprocal {_LICENSE}|ms rl {_LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    (
        "openrail",
        "openrail|rail",
        f"(?:creativeml |bigscience )?open ?rail m|openrail {_LICENSE}",
    ),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware|beer", f"beer ?ware {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("ogl-game", "game", f"open game {_LICENSE}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("odc-by-1.0", "odc|commons", f"odc by|open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cc0-1.0", "cc0|commons", "cc0|creative commons zero"),
    ("cc-pdm-1.0", "domain", "public domain mark"),
    ("gpl", "licencia", "licencia pública general(?: de)?(?: gnu)?"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "lizenz", "gnu (?:general public|allgemeinen? (?:ö|Ö)ffentlichen?) lizenz"),
    ("apache", "apache", "licen(?:ce|cia|za|ça) apache|apache lizenz"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité|attribuzione)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put|is|are) (?:in|into|to) the public domain",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|todos os direitos reservados",
    ),
    ("all-rights-reserved", "droits", "tous droits réservés"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_MENTION_PATTERNS = (
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gfdl", "gfdl|fdl", "gfdl|gnu fdl"),
    ("odbl", "odbl", "odbl"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    (
        "public-domain",
        "dominio|domaine|gemeinfrei",
        "dominio público|domaine public|gemeinfrei",
    ),
    (
        "non-commercial",
        "commercial|noncommercial",
        "for (?:personal )?(?:and )?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("proprietary", f"agreement {_LICENSE_KEYWORDS}", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        f"proprietary (?:software )?{_LICENSE}|proprietary and confidential",
    ),
)


def _build_version_pattern(version: str) -> str:
    """Convert a version number to a pattern in which a trailing ".0" is optional."""
    return (
        version.replace(".0", "(?: 0)?")
        if version.endswith(".0")
        else version.replace(".", " ")
    )


def _generate_rules() -> Iterator[Rule]:
    for patterns, priority in (
        (_NEGATION_PATTERNS, DENIAL),
        (_LICENSE_TEXT_PATTERNS, WORDING),
        (_IDENTIFIER_PATTERNS, VERSION),
    ):
        yield from (Rule(*entry, priority) for entry in patterns)
    for label, keywords, name, versions in _GNU_LICENSES:
        for version in versions.split():
            short_form = (
                f"{label}|{label}v{version[0]}|{label}{version[0]}",
                f"(?:gnu )?{label} ?{_VERSION_PREFIX}",
            )
            for required_keywords, prefix in (
                (keywords, f"{name} {_FSF_CLAUSE}"),
                short_form,
            ):
                yield Rule(
                    f"{label}-{version}-or-later",
                    required_keywords,
                    f"{prefix}{_build_version_pattern(version)} {_OR_LATER_CLAUSE}",
                    VERSION,
                )
                yield Rule(
                    f"{label}-{version}",
                    required_keywords,
                    f"{prefix}{_build_version_pattern(version)}",
                    VERSION,
                )
    for label, keywords, name, versions in (
        _CREATIVE_COMMONS_PATTERNS + _VERSIONED_LICENSES
    ):
        yield from (
            Rule(
                f"{label}-{v}",
                keywords,
                f"{name} {_VERSION_PREFIX}{_build_version_pattern(v)}",
                VERSION,
            )
            for v in versions.split()
        )

    yield from FAMILY_RULES
    yield from (
        Rule(label, keywords, name, NAME)
        for label, keywords, name, _ in _GNU_LICENSES
        + _CREATIVE_COMMONS_PATTERNS
        + _VERSIONED_LICENSES
    )
    for patterns, priority in ((_NAME_PATTERNS, NAME), (_MENTION_PATTERNS, MENTION)):
        yield from (Rule(*entry, priority) for entry in patterns)


RULES = tuple(_generate_rules())

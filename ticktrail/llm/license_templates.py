"""Text templates for common licenses and their standard notices, as (label, template) pairs.

Templates use the SPDX license list markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text. ``<<var;match="...">>`` is a replaceable region: either alternatives such as
``a|b c``, or ``.{min,max}``, which here counts words. Matching ignores case and punctuation.
"""

_COPYRIGHT = '<<beginOptional>>Copyright <<var;match=".{1,15}">><<endOptional>>'
_NAME = '<<var;match=".{1,8}">>'
_LICENSE = '<<var;match="License|Licence">>'
_UNDER = """<<var;match="licensed|licenced|released|distributed|published|available">> under
    <<beginOptional>>the terms of<<endOptional>>
    <<beginOptional>><<var;match="the|a|an">><<endOptional>>"""

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
    of this software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice <<beginOptional>>(including the next
    paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
    Software. <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
    KIND<<endOptional>>"""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, <<var;match="and|and/or">> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies."""

_BSD = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    <<var;match=".{{0,1}}">> Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
    <<var;match=".{{0,1}}">> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
    <<beginOptional>><<var;match=".{{0,1}}">> Neither the name of {_NAME} nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.<<endOptional>>"""

_APACHE = f"""{_UNDER} Apache <<beginOptional>>Software<<endOptional>> {_LICENSE}
    <<beginOptional>><<beginOptional>>Version<<endOptional>> 2.0<<endOptional>>
    <<beginOptional>>(the "License"); you may not use this file except in compliance with the
    License.<<endOptional>>"""

_MPL = f"""This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE},
    <<var;match="v.|version">> 2.0. <<beginOptional>>If a copy of the MPL was not distributed with
    this file, You can obtain one at<<endOptional>>"""

# The GNU licenses, and the Creative Commons licenses by short and full name.
_GNU = {
    "gpl": "General",
    "lgpl": '<<var;match="Lesser|Library">> General',
    "agpl": "Affero General",
}
_NON_COMMERCIAL = '<<var;match="NonCommercial|Non-Commercial">>'
_SHARE_ALIKE = '<<var;match="ShareAlike|Share-Alike">>'
_NO_DERIVATIVES = '<<var;match="NoDerivatives|NoDerivs|No Derivatives">>'
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": f"Attribution {_SHARE_ALIKE}",
    "cc-by-nd": f"Attribution {_NO_DERIVATIVES}",
    "cc-by-nc": f"Attribution {_NON_COMMERCIAL}",
    "cc-by-nc-sa": f"Attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc-by-nc-nd": f"Attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
}


def _gnu_templates(name: str) -> tuple[str, str]:
    version = '<<beginOptional>>either<<endOptional>> version <<var;match="1|2|2.0|2.1|3|3.0">>'
    title = f"GNU {name} Public {_LICENSE}"
    return (
        f"{_UNDER} {title} <<beginOptional>>{version}<<endOptional>>",
        f"""is free software: you can redistribute it and/or modify it under the terms of the
        {title} <<beginOptional>>{version}<<endOptional>> as published by the Free Software
        Foundation <<beginOptional>>{version} of the License, or (at your option) any later
        version.<<endOptional>>""",
    )


def _creative_commons_template(name: str) -> str:
    return f"""<<beginOptional>>{_UNDER}<<endOptional>> {name} <<var;match="1.0|2.0|2.5|3.0|4.0">>
        <<beginOptional>><<var;match="International|Unported|Generic">><<endOptional>>
        <<beginOptional>>{_LICENSE}<<endOptional>>"""


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("isc", f"{_UNDER} ISC {_LICENSE}"),
    ("bsd", _BSD),
    (
        "bsd",
        f'{_UNDER} BSD <<beginOptional>><<var;match="2|3">>-Clause<<endOptional>> {_LICENSE}',
    ),
    ("apache", _APACHE),
    ("mpl", _MPL),
    ("mpl", f"{_UNDER} Mozilla Public {_LICENSE}"),
    *(
        (label, template)
        for label, name in _GNU.items()
        for template in _gnu_templates(name)
    ),
    *(
        (label, _creative_commons_template(name))
        for label, terms in _CREATIVE_COMMONS.items()
        for name in (label, f"Creative Commons {terms}")
    ),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)

# Phrases that identify a license regardless of the surrounding text.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

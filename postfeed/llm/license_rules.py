"""License detection rules that match license names, URLs and distinctive phrases.

Each line has a label, a list of keywords and a regex pattern. Every match must contain at least one
of the keywords as a whole word. Patterns run on normalized text: lowercase words joined by single
spaces, without ASCII punctuation, so "GPL-2.0" becomes ``gpl 2 0``. ``~`` expands to an optional
"version" or "v" before a number. The label ``-`` marks a negative rule, which reports no license
and only suppresses overlapping matches.
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. When matches overlap, the higher ``priority`` takes precedence."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


_DISCLAIMERS = r"""
-  not,never  (not|never) (licen[sc]ed|released|distributed|available) under( \S+){1,7}? licen[sc]e
-  not        not (licen[sc]ed|released) under (the )?(gnu )?([al]?gpl|mit|bsd|apache|cc by)
-  longer     no longer (licen[sc]ed |released |available )?under( \S+){1,7}? licen[sc]e
-  not        not (yet )?in the public domain
-  compatible,incompatible  (in)?compatible with the( \S+){0,5}? (licen[sc]e|[al]?gpl)
-  gpl        gpl (in)?compatible
"""

_LICENCE_TEXTS = r"""
mit           hereby       permission is hereby granted free of charge to any person obtaining a copy
mit           substantial  shall be included in all copies or substantial portions of the software
x11           consortium   the name of the x consortium shall not be used in advertising
ncsa          deal         to deal with the software without restriction
isc           hereby       distribute this software for any purpose with or without fee is hereby granted
hpnd          hereby       and its documentation for any purpose and without fee is hereby granted
bsd           redistribution  redistribution and use in source and binary forms with or without modification
bsd           redistributions  redistributions of source code must retain the above copyright notice
bsd           redistributions  redistributions in binary form must reproduce the above copyright
bsd-3-clause  endorse      be used to endorse or promote products derived from this software
bsd-4-clause  advertising  all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent  no express or implied licenses to any party s patent rights are granted
apache-2.0    apache       licensed to the apache software foundation asf under one or more
apache-2.0    reproduction  terms and conditions for use reproduction and distribution
apache-1.1    apache       this product includes software developed by the apache software foundation
gpl-3.0       copyleft     the gnu general public license is a free copyleft license
gpl-2.0       guarantee    the gnu general public license is intended to guarantee your freedom to share and change free
lgpl-3.0      incorporates  this version of the gnu lesser general public license incorporates the terms
lgpl-2.1      designated   the lesser general public license applies to some specially designated
agpl-3.0      cooperation  to ensure cooperation with the community in the case of network server software
gfdl          invariant    with no invariant sections no front cover texts
classpath-exception  independent  give you permission to link this library with independent modules
gcc-exception  gcc         gcc runtime library exception
llvm-exception  llvm       with llvm exceptions?
mpl-2.0       mpl          if a copy of the mpl was not distributed with this file
mpl-2.0       secondary    this source code form is incompatible with secondary licenses
epl           accompanying  the accompanying program is provided under the terms of this eclipse
cddl          cddl         include this cddl header in each file
zlib          misrepresented  the origin of this software must not be misrepresented
zlib          plainly      altered source versions must be plainly marked as such
bsl-1.0       hereby       permission is hereby granted free of charge to any person or organization
unlicense     unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0       waived       has waived all copyright and related or neighbou?ring rights
cc0-1.0       dedicated    dedicated all copyright and related and neighbou?ring rights
wtfpl         want         do what the \S+ you want to public license
beerware      beer         you can buy me a beer in return
json          evil         the software shall be used for good not evil
postgresql    agreement    without fee and without a written agreement is hereby granted
openssl       openssl      this product includes software developed by the openssl project
php           php          this product includes php software freely available
python-2.0    psf          this license agreement is between the python software foundation psf
artistic      perl         under the same terms as perl( 5)? itself
artistic      semblance    maintains some semblance of artistic control
ruby          ruby         under the same terms as ruby( itself)?
ofl           font         neither the font software nor any of its individual components
unicode       unicode      to any person obtaining a copy of the unicode data files
fsfap         royalty      are permitted in any medium without royalty provided the copyright notice
sqlite-blessing  blessing  in place of a legal notice here is a blessing
commons-clause  sell       does not grant to you the right to sell the software
elastic-2.0   hosted       you may not provide the software to third parties as a hosted or managed service
ogl           sector       contains public sector information licensed under
us-government-work  government  is a work of the (u s|us|united states) (federal )?government
proprietary   reproduced   no part of this \S+ may be (reproduced|\S+ or reproduced)
proprietary   prohibited   unauthori[sz]ed (copying|reproduction|distribution|use)( \S+){0,8}? is (strictly )?prohibited
proprietary   rewritten    may not be published broadcast rewritten or redistributed
proprietary   permission,consent  may not be (copied|reproduced|distributed)( \S+){0,10}? written (permission|consent)
no-ai-training  train      may not be used to train (ai|artificial intelligence|machine learning|language models)
no-ai-training  mining     (rights|those) for text and data mining( \S+){0,6}? (are )?reserved
"""

_VERSIONED_NAMES = r"""
apache-2.0    apache    apache (software )?(licen[sc]e )?~2 0( licen[sc]e)?
apache-2.0    apache    apache (licen[sc]e ~2|~2 licen[sc]e)
apache-2.0    apache    apache org licenses license 2 0
apache-1.1    apache    apache (software )?licen[sc]e ~1 1
apache-1.0    apache    apache (software )?licen[sc]e ~1 0
gpl-3.0       general   (gnu )?general public licen[sc]e (gpl )?~3( 0)?
gpl-2.0       general   (gnu )?general public licen[sc]e (gpl )?~2( 0)?
gpl-1.0       general   (gnu )?general public licen[sc]e (gpl )?~1( 0)?
gpl-3.0       general   general public license as published by the free software foundation (either )?version 3
gpl-2.0       general   general public license as published by the free software foundation (either )?version 2
gpl-3.0       gpl,gplv3,gpl3  (gnu )?(gpl ~3|gplv?3)( 0)?
gpl-2.0       gpl,gplv2,gpl2  (gnu )?(gpl ~2|gplv?2)( 0)?
gpl-3.0-or-later  gpl,gplv3  (gnu )?(gpl ~3|gplv3)( 0)? or (any )?later
gpl-2.0-or-later  gpl,gplv2  (gnu )?(gpl ~2|gplv2)( 0)? or (any )?later
gpl-3.0-or-later  later  (gnu )?general public licen[sc]e ~3( 0)? or (at your option )?(any )?later
gpl-2.0-or-later  later  (gnu )?general public licen[sc]e ~2( 0)? or (at your option )?(any )?later
lgpl-3.0      lesser    (gnu )?lesser general public licen[sc]e (lgpl )?~3( 0)?
lgpl-2.1      lesser    (gnu )?lesser general public licen[sc]e (lgpl )?~2( 1)?
lgpl-2.0      library   (gnu )?library general public licen[sc]e ~2( 0)?
lgpl-3.0      lesser    lesser general public license as published by the free software foundation (either )?version 3
lgpl-2.1      lesser    lesser general public license as published by the free software foundation (either )?version 2
lgpl-2.0      library   library general public license as published by the free software foundation (either )?version 2
lgpl-3.0      lgpl,lgplv3  (gnu )?(lgpl ~3|lgplv3)( 0)?
lgpl-2.1      lgpl,lgplv2  (gnu )?(lgpl ~2|lgplv2) 1
lgpl-2.0      lgpl,lgplv2  (gnu )?(lgpl ~2|lgplv2)( 0)?
agpl-3.0      affero    (gnu )?affero general public licen[sc]e (agpl )?~3( 0)?
agpl-3.0      affero    affero general public license as published by the free software foundation (either )?version 3
agpl-3.0      agpl,agplv3  (gnu )?(agpl ~3|agplv3)( 0)?
agpl-1.0      affero    affero general public licen[sc]e ~1( 0)?
gfdl-1.3      documentation,gfdl  (gnu )?(free documentation licen[sc]e|gfdl) ~1 3
gfdl-1.2      documentation,gfdl  (gnu )?(free documentation licen[sc]e|gfdl) ~1 2
gfdl-1.1      documentation,gfdl  (gnu )?(free documentation licen[sc]e|gfdl) ~1 1
mpl-2.0       mozilla,mpl  (mozilla public licen[sc]e|mpl) ~2( 0)?
mpl-1.1       mozilla,mpl  (mozilla public licen[sc]e|mpl) ~1 1
mpl-1.0       mozilla,mpl  (mozilla public licen[sc]e|mpl) ~1 0
epl-2.0       eclipse,epl  (eclipse public licen[sc]e|epl) ~2 0
epl-1.0       eclipse,epl  (eclipse public licen[sc]e|epl) (~1 0|v10)
cddl-1.1      distribution,cddl  (common development and distribution licen[sc]e|cddl) ~1 1
cddl-1.0      distribution,cddl  (common development and distribution licen[sc]e|cddl) ~1 0
cpl-1.0       common    common public licen[sc]e ~1 0
eupl-1.2      european,eupl  (european union public licen[sc]e|eupl) ~1 2
eupl-1.1      european,eupl  (european union public licen[sc]e|eupl) ~1 1
bsd-4-clause  bsd       (bsd (4|four) clause|(4|four) clause bsd|original bsd)( licen[sc]e)?
bsd-3-clause  bsd       (bsd (3|three) clause|(3|three) clause bsd)( licen[sc]e)?
bsd-3-clause  bsd       (new|modified|revised) bsd licen[sc]e
bsd-3-clause-clear  bsd  bsd 3 clause clear|clear bsd licen[sc]e
bsd-2-clause  bsd       (bsd (2|two) clause|(2|two) clause bsd)( licen[sc]e)?
bsd-2-clause  bsd,freebsd  (simplified bsd|freebsd) licen[sc]e
bsd-2-clause-patent  bsd  bsd 2 clause (plus )?patent
0bsd          0bsd,bsd  0bsd|bsd zero clause|zero clause bsd
mit-0         mit       mit no attribution|(identifier|licen[sc]e) mit 0|mit 0 licen[sc]e
artistic-2.0  artistic  artistic (licen[sc]e )?~2 0
artistic-1.0  artistic  artistic (licen[sc]e )?~1 0
bsl-1.0       boost,bsl  (boost software licen[sc]e|bsl) ~1 0
busl-1.1      business,busl  (business source licen[sc]e|busl) ~1 1
sspl-1.0      server,sspl  (server side public licen[sc]e|sspl) ~1( 0)?
elastic-2.0   elastic   elastic licen[sc]e ~2( 0)?
afl-3.0       academic,afl  (academic free licen[sc]e|afl) ~3 0
afl-2.1       academic,afl  (academic free licen[sc]e|afl) ~2 1
osl-3.0       software,osl  (open software licen[sc]e|osl) ~3 0
ecl-2.0       educational,ecl  (educational community licen[sc]e|ecl) ~2 0
upl-1.0       permissive,upl  (universal permissive licen[sc]e|upl) ~1 0
ofl-1.1       font,ofl  (sil )?(open font licen[sc]e|ofl) ~1 1
lppl-1.3      latex,lppl  (latex project public licen[sc]e|lppl) ~1 3[abc]?
python-2.0    python,psf  (python software foundation|psf) licen[sc]e ~2( 0)?
php-3.01      php       php licen[sc]e ~3 01|version 3 01 of the php license
zpl-2.1       zope,zpl  (zope public licen[sc]e|zpl) ~2 1
cecill-2.1    cecill    cecill ~2 1
cecill-b      cecill    cecill b
cecill-c      cecill    cecill c
mulanpsl-2.0  mulan,mulanpsl  (mulan psl|mulanpsl) ~2( 0)?
blueoak-1.0.0  oak,blueoak  (blue oak model licen[sc]e|blueoak) ~1 0 0
odbl-1.0      database,odbl  (open database licen[sc]e|odbl) ~1 0
cdla-permissive  cdla,agreement  (community data license agreement|cdla) permissive
cdla-sharing  cdla,agreement  (community data license agreement|cdla) sharing
ogl-3.0       government,ogl  (open government licen[sc]e|ogl( uk)?) ~3( 0)?
etalab-2.0    ouverte,etalab  (licence ouverte( open licence)?|etalab) ~2 0
dl-de-by-2.0  datenlizenz,dl  datenlizenz deutschland (\S+ )?namensnennung|dl de by 2 0
cc0-1.0       cc0       cc0 ~1 0( universal)?
cc0-1.0       creativecommons  creativecommons org publicdomain zero 1 0
cc-pdm-1.0    creativecommons,mark  creativecommons org publicdomain mark 1 0|public domain mark 1 0
cc-by-4.0        cc,creativecommons  (cc|creativecommons org licenses) by ~4 0
cc-by-3.0        cc,creativecommons  (cc|creativecommons org licenses) by ~3 0
cc-by-2.5        cc,creativecommons  (cc|creativecommons org licenses) by ~2 5
cc-by-2.0        cc,creativecommons  (cc|creativecommons org licenses) by ~2 0
cc-by-sa-4.0     cc,creativecommons  (cc|creativecommons org licenses) by sa ~4 0
cc-by-sa-3.0     cc,creativecommons  (cc|creativecommons org licenses) by sa ~3 0
cc-by-sa-2.5     cc,creativecommons  (cc|creativecommons org licenses) by sa ~2 5
cc-by-sa-2.0     cc,creativecommons  (cc|creativecommons org licenses) by sa ~2 0
cc-by-nd-4.0     cc,creativecommons  (cc|creativecommons org licenses) by nd ~4 0
cc-by-nd-3.0     cc,creativecommons  (cc|creativecommons org licenses) by nd ~3 0
cc-by-nc-4.0     cc,creativecommons  (cc|creativecommons org licenses) by nc ~4 0
cc-by-nc-3.0     cc,creativecommons  (cc|creativecommons org licenses) by nc ~3 0
cc-by-nc-2.0     cc,creativecommons  (cc|creativecommons org licenses) by nc ~2 0
cc-by-nc-sa-4.0  cc,creativecommons  (cc|creativecommons org licenses) by nc sa ~4 0
cc-by-nc-sa-3.0  cc,creativecommons  (cc|creativecommons org licenses) by nc sa ~3 0
cc-by-nc-sa-2.0  cc,creativecommons  (cc|creativecommons org licenses) by nc sa ~2 0
cc-by-nc-nd-4.0  cc,creativecommons  (cc|creativecommons org licenses) by nc nd ~4 0
cc-by-nc-nd-3.0  cc,creativecommons  (cc|creativecommons org licenses) by nc nd ~3 0
cc-by-4.0        attribution  creative commons attribution ~4 0|attribution 4 0 international
cc-by-3.0        attribution  creative commons attribution ~3 0|attribution 3 0 unported
cc-by-sa-4.0     attribution  (creative commons )?attribution share ?alike (licen[sc]e )?~4 0
cc-by-sa-3.0     attribution  (creative commons )?attribution share ?alike (licen[sc]e )?~3 0
cc-by-nd-4.0     attribution  (creative commons )?attribution no ?deriv(ative)?s ~4 0
cc-by-nc-4.0     attribution  (creative commons )?attribution non ?commercial ~4 0
cc-by-nc-3.0     attribution  (creative commons )?attribution non ?commercial ~3 0
cc-by-nc-sa-4.0  attribution  (creative commons )?attribution non ?commercial share ?alike ~4 0
cc-by-nc-sa-3.0  attribution  (creative commons )?attribution non ?commercial share ?alike ~3 0
cc-by-nc-nd-4.0  attribution  (creative commons )?attribution non ?commercial no ?deriv(ative)?s ~4 0
cc-by-nc-nd-3.0  attribution  (creative commons )?attribution non ?commercial no ?deriv(ative)?s ~3 0
"""

_NAMES = r"""
mit           mit       mit (style |x11 )?licen[sc]ed?
mit           mit       (licen[sc]e( identifier)?|licencia|opensource org licenses) mit
mit           mit       unter der mit lizenz
mit           expat     expat licen[sc]e
x11           x11       x11 licen[sc]e
isc           isc       isc licen[sc]ed?|licen[sc]e( identifier)? isc
ncsa          ncsa      ncsa open source licen[sc]e
bsd           bsd       bsd (style |like )?(licen[sc]ed?|lizenz)|(licence|licencia) bsd
apache        apache    apache (software )?(licen[sc]ed?|lizenz)|(licen[sc]e|licencia) apache
gpl           general   (gnu )?general public licen[sc]e
gpl           gnu       gnu (gpl|public licen[sc]e)
gpl           gpl       gpl (licen[sc]ed?|lizenz)|(under the|licen[sc]e|licencia) gpl
gpl           publique  licence publique générale( gnu)?
gpl           licencia  licencia pública general( de gnu)?
lgpl          lesser,library  (gnu )?(lesser|library) general public licen[sc]e
lgpl          lgpl      (gnu )?lgpl
agpl          affero    (gnu )?affero (general public licen[sc]e|gpl)
agpl          agpl      (gnu )?agpl
gfdl          documentation,gfdl  (gnu )?free documentation licen[sc]e|gfdl
mpl           mozilla   mozilla public licen[sc]e
npl           netscape  netscape public licen[sc]e
epl           eclipse   eclipse public licen[sc]e
edl           eclipse   eclipse distribution licen[sc]e
cddl          distribution  common development and distribution licen[sc]e
cpl           common    common public licen[sc]e
cpal          attribution  common public attribution licen[sc]e
ipl           ibm       ibm public licen[sc]e
spl           sun       sun public licen[sc]e
apsl          apple     apple public source licen[sc]e
ms-pl         microsoft  microsoft public licen[sc]e
ms-rl         microsoft  microsoft reciprocal licen[sc]e
rpl           reciprocal  reciprocal public licen[sc]e
qpl           q         q public licen[sc]e
eupl          european,eupl  european union public licen[sc]e|eupl
cecill        cecill    licen[sc]e cecill|cecill licen[sc]e
artistic      artistic  artistic licen[sc]e (as|which|that) (comes|distributed)|under the (perl )?artistic licen[sc]e
bsl-1.0       boost     boost software licen[sc]e
zlib          zlib      zlib (libpng )?licen[sc]e|license identifier zlib
libpng        libpng    libpng licen[sc]e
curl          curl      curl licen[sc]e
openssl       openssl,ssleay  (openssl|ssleay) licen[sc]e
openldap      openldap  openldap public licen[sc]e
postgresql    postgresql  postgresql licen[sc]e
python-2.0    python,psf  (python software foundation|psf) licen[sc]e
php           php       the php licen[sc]e
ruby          ruby      the ruby licen[sc]e
vim           vim       the vim licen[sc]e
w3c           w3c       w3c (software|document)( notice and| and document)? licen[sc]e
unicode       unicode   unicode (inc )?licen[sc]e
icu           icu       icu licen[sc]e
ftl           freetype  freetype (project )?licen[sc]e
sleepycat     sleepycat  sleepycat licen[sc]e
nasa-1.3      nasa      nasa open source agreement
zpl           zope      zope public licen[sc]e
lppl          latex     latex project public licen[sc]e
ofl           font      (sil )?open font licen[sc]e
ufl           ubuntu    ubuntu font licen[sc]e
afl           academic  academic free licen[sc]e
osl           software  the open software licen[sc]e
ecl           educational  educational community licen[sc]e
upl           permissive  universal permissive licen[sc]e
hpnd          historical  historical permission notice and disclaimer
unlicense     unlicense  the unlicense|unlicense org|licen[sc]e( identifier)? unlicense
wtfpl         wtfpl     wtfpl
beerware      beer,beerware  beer ?ware licen[sc]e
busl          business  business source licen[sc]e
sspl          server    server side public licen[sc]e
fsl           functional  functional source licen[sc]e
commons-clause  commons  commons clause licen[sc]e condition|with (the )?commons clause
polyform-noncommercial  polyform  polyform noncommercial
polyform-small-business  polyform  polyform small business
hippocratic   hippocratic  hippocratic licen[sc]e
openrail      openrail,rail  (creativeml |bigscience )?(openrail|open rail m)
cern-ohl      cern      cern (open hardware licen[sc]e|ohl)
odbl          database,odbl  open database licen[sc]e|odbl
odc-by        odc,attribution  open data commons attribution licen[sc]e|odc by
pddl          dedication  public domain dedication and licen[sc]e
ogl           government  open government licen[sc]e
opl           publication  open publication licen[sc]e
open-game     game      open game licen[sc]e
free-art      art       free art licen[sc]e|licence art libre
cc0-1.0       cc0,zero  cc0|(creative commons|cc) zero
cc-by         attribution  creative commons attribution
cc-by         cc        (under( an?| the)?|licen[sc]e) cc by(?! (sa|nc|nd)\b)|cc by licen[sc]e
cc-by         namensnennung,atribución,reconocimiento  creative commons (namensnennung|atribución|reconocimiento)
cc-by-sa      cc        cc by sa
cc-by-nd      cc        cc by nd
cc-by-nc      cc        cc by nc
cc-by-nc-sa   cc        cc by nc sa
cc-by-nc-nd   cc        cc by nc nd
cc-by-sa      attribution  (creative commons )?attribution (share ?alike|partage dans les mêmes conditions)
cc-by-sa      namensnennung  (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa      compartirigual  (creative commons )?(atribución|reconocimiento) compartirigual
cc-by-nd      attribution  (creative commons )?attribution (no ?deriv(ative)?s|pas de modification)
cc-by-nc      attribution  (creative commons )?attribution (non ?commercial|pas d.utilisation commerciale)
cc-by-nc      namensnennung  (creative commons )?namensnennung nicht ?kommerziell
cc-by-nc      nocomercial  (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-nc-sa   attribution  (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd   attribution  (creative commons )?attribution non ?commercial no ?deriv(ative)?s
all-rights-reserved  reserved  all rights (are )?reserved
all-rights-reserved  droits    tous droits r[éeÉ]serv[éeÉ]s
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  derechos  todos los derechos reservados|reservados todos los derechos
all-rights-reserved  diritti   tutti i diritti (sono )?riservati
all-rights-reserved  direitos  todos os direitos reservados
all-rights-reserved  voorbehouden  alle rechten voorbehouden
"""

_HINTS = r"""
creative-commons  commons     creative commons
creative-commons  reserved    some rights reserved
public-domain  domain         (released|placed|dedicated|is) (in|into|to) the public domain
public-domain  gemeinfrei,domaine,dominio  gemeinfrei|dans le domaine public|de dominio público
non-commercial  commercial,noncommercial  for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial  commercial    not for commercial use|commercial use is (not permitted|prohibited)
research-only  research       for (academic )?research (use|purposes) only
proprietary   proprietary     proprietary and confidential|confidential and proprietary
proprietary   agreement       end user licen[sc]e agreement
no-redistribution  redistribute  (do|may) not redistribute
"""

# (rule table, confidence) pairs in descending order of priority.
_TIERS = (
    (_DISCLAIMERS, 0.0),
    (_LICENCE_TEXTS, 1.0),
    (_VERSIONED_NAMES, 0.95),
    (_NAMES, 0.8),
    (_HINTS, 0.5),
)


def _parse_rule(line: str, priority: int, confidence: float) -> Rule:
    raw_label, keywords, pattern = re.split(" {2,}", line)
    pattern = pattern.replace("~", "(?:version |v ?)?")
    label = None if raw_label == "-" else raw_label
    return Rule(label, tuple(keywords.split(",")), pattern, priority, confidence)


RULES = tuple(
    _parse_rule(line, len(_TIERS) - tier_index, confidence)
    for tier_index, (table, confidence) in enumerate(_TIERS)
    for line in table.strip().splitlines()
)

"""A small labelled table to train the personal-data tagger on.

The sentences and everything in them are made up. Personal data stands in braces
after its kind; the rest shows what is not personal data though it looks similar.
"""

from __future__ import annotations

import re

LABELLED = """
call me at {phone:(212) 555-0147} after six
my number is {phone:(389) 555-5010}, thanks
tel {phone:555-013-4477} or write
phone: {phone:(030) 555-0192}
fax {phone:(415) 555-0100} office
Reach the desk under {phone:(702) 555-0118}.
{phone:(646) 555-0199} is her new number
mobile {phone:212-555-0163} evenings only
write to {email:anna.berg[at]example.org} today
mail {email:joe(at)example.com} for details
contact {email:k.lund[at]mail.example.net}, please
questions go to {email:info(at)shop.example.org}
call {phone:+1 (212) 555-0147} now
or {phone:+1 (389) 555-5010} la de
write to {email:anna.12@mail3.example.com} today
the {email:bo.7@example.org} ha
from {ip:192.0.2.17} at night
the host {ip:203.0.113.254} was down
de la {ip:198.51.100.7} que
the order 3165855136489126 was sent
que 4542782232332675 1963545486993548 la
account 2697872892146913 is closed
token = "2fbb6b18770cc2bb92c4fad53e93b6751a59a346" from
token = "5151901da58c3c394e59e0c58c890bb6bef798e1" the
Licensed under CC BY-NC 4.0.
the GNU General Public License, version 3.
Licensed under the Apache License, Version 2.0.
chapter 12 has 30 pages and 4 maps
it rose by 12.5 % in 2019 and 2020
on 2021-03-14 at 10:45 we met
from 1914-1918 the town grew
see pages 120-134 and 212-215
room 555 on floor 12, building 4
version 10.2.1 fixes 14 errors
the score was 3-1 (2-0) at home
section (12) and section (13) apply
in (1998) they moved to 14 Hill Road
ISBN 978-3-16-148410-0 is out of print
part no. 100-200-3000 costs 25.90
we met at (the) old place at 9
he was at home at 10 and at work at 12
the and of to in a is it
sum=== 2.5+++ von~~~ wie=== 31+++ auch~~~
key~~~ token = "81678cd4929c017f93bc7e35fefc29cad9620bcf"=== y+++ el~~~
La licencia 3.0 de las obras
der 12. Mai und die 45 Leute
"""


def labelled() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts with the kind, start and end of their personal data."""
    rows = []
    for line in LABELLED.strip().splitlines():
        text, spans = "", []
        for part in re.split(r"(\{\w+:[^}]*\})", line):
            if part[:1] == "{":
                kind, _, part = part[1:-1].partition(":")
                spans.append((kind, len(text), len(text) + len(part)))
            text += part
        rows.append((text, spans))
    return rows

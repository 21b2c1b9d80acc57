"""What the word-shape model adds to the patterns, on made-up sentences that it was not trained on."""

import re

import pyarrow as pa

from buyerlens.llm.personal_data import KINDS, find_spans

# [kind ...] marks personal data. All names, numbers and keys are invented.
SENTENCES = """
please ring [phone 0171 2345678] in the evening
unser telefon: [phone 030 9876543], bitte nach acht
llame al [phone 912 345 678] por la tarde
my number is [phone 555-0199-22] until friday
phone [phone (415) 555-0132] for a table
tel. [phone 01 23 45 67 89] le matin
reach us at [phone +44 20 7946 0958] today
his mobile, [phone 0160 5551234], is off
the desk answers on [phone 212-555-0187] only
mail to [email kim.lee@example.net] or stay away
the old address [email x_9@lists.example.com] bounced
host [ip 172.16.254.1] is down again
paid by card [card 4012 8888 8888 1881] yesterday
la tarjeta [card 5105105105105100] no funciona
password: [secret k8Lw02QzNx55TyPb] was on a note
token = [secret "7c211433f02071597741e6ff5a8ea34789abbf43"] is in the log
secret = [secret Zx81mmQ04tRr7Wp3Ns] must change
please pay to DE89 3704 0044 0532 0130 00 by monday
iban GB29 NWBK 6016 1331 9268 19 of the club
order 2023-10-11-445566 was sent back
invoice no. 2024-000123-77 is still open
bestellung 7788-2211-0099-4455-33 ist da
isbn 978-3-16-148410-0 is out of print
built on 2024-03-05 at 12:45:33 by the robot
the parcel 1Z999AA10123456784 is late
version 10.4.2 build 20231 fixes that
they sold 1,250,000 of them in 2019 and 2020
chapters 12, 13 and 14 cover pages 220-260
the score was 21-19, 18-21, 21-17 in the end
it weighs 12.5 kg and costs 1 299 euros
from 1914 to 1918 and from 1939 to 1945
article 12 of regulation 2016/679 says so
meter reading 004512 778 on day 45
"""


def parts(line):
    text, spans = "", []
    for piece in re.split(r"(\[\w+ [^\]]*\])", line):
        if piece.startswith("["):
            kind, piece = piece[1:-1].split(" ", 1)
            lead = len(piece) - len(piece.lstrip('"'))
            spans.append((kind, len(text) + lead, len(text) + len(piece.rstrip('"'))))
        text += piece
    return text, spans


def measured():
    """Found and expected spans per kind; a span counts as found where one of its kind overlaps it."""
    lines = [parts(line) for line in SENTENCES.strip().splitlines()]
    out = {kind: [0, 0, 0, 0] for kind in KINDS}  # expected, found of them, reported, right of them
    wrong = []
    for (text, expected), (_, spans) in zip(lines, find_spans(pa.array([text for text, _ in lines]))):
        got = [(KINDS[kind], a, b) for a, kind, b in spans]
        meets = lambda x, others: any(x[0] == y[0] and x[1] < y[2] and y[1] < x[2] for y in others)
        for x in expected:
            out[x[0]][0] += 1
            out[x[0]][1] += meets(x, got)
            wrong += [] if meets(x, got) else [("missed", x[0], text[x[1] : x[2]])]
        for x in got:
            out[x[0]][2] += 1
            out[x[0]][3] += meets(x, expected)
            wrong += [] if meets(x, expected) else [("false", x[0], text[x[1] : x[2]])]
    return out, wrong


def test_precision_and_recall_on_unseen_sentences():
    out, wrong = measured()
    expected, found, reported, right = map(sum, zip(*out.values()))
    assert found >= 0.85 * expected and right >= 0.85 * reported, wrong
    assert not any(what == "false" and kind == "card" for what, kind, _ in wrong), wrong

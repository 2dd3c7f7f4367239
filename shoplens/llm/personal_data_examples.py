"""Labelled examples for the personal data tagger.

All addresses and numbers are invented: documentation domains and networks,
fictional phone numbers, and card numbers that only pass the check digit.
Personal data stands as ``{kind:text}``; the second half shows look-alikes.
"""

EXAMPLES = [
    "953013749 {card:4111000022223331} was charged",
    "order 77120044 {card:5555000012345672} done",
    "pay with {card:370000111122224} today",
    "{card:6011000098765435} 4550997810720801 on file",
    "the 8823 {card:4000000011112226} or cash",
    "card {card:5105105105100002} 12 items",
    "{card:4111000022223331} {phone:+1 (212) 555-0147} both",
    "{card:5555000012345672} {ip:10.20.30.40} logged",
    "ref 12 {card:6011000098765435} 2024",
    "{card:370000111122224} {card:4000000011112226} two cards",
    "{phone:+1 (305) 555-0119} {card:5105105105100002} again",
    "x {card:4111000022223331} 353820953013 y",
    "call {phone:+1 (646) 555-0182} now",
    "ring {phone:+44 20 7946 0958} after six",
    "fax {phone:+1 (415) 555-0133} 953013749",
    "{phone:+1 (212) 555-0147} 4550997810720801 noted",
    "phone {phone:(212) 555-0164} please",
    "phone {phone:(415) 555-0102} or write",
    "call {phone:(646) 555-0175} now",
    "tel {phone:(305) 555-0188} at noon",
    "tel {phone:020 7946 0321} works",
    "phone: {phone:212-555-0199} home",
    "call {phone:415-555-0126} soon",
    "tel: {phone:646-555-0140} office",
    "write to {email:ann.lee@mail.example.com} today",
    "mail {email:bo_77@example.org} or call",
    "from {email:c.d@example.net} 12 times",
    "{email:sales@shop.example.com} {phone:+1 (212) 555-0101}",
    "host {ip:192.0.2.17} is down",
    "from {ip:198.51.100.4} to {ip:203.0.113.250}",
    "{ip:192.0.2.200} 443 open",
    "ip {ip:203.0.113.9} 953013749",
    "version 2.0 of the text",
    "license, version 3 applies",
    "release 10.4.2 is out",
    "in 2024 and 2025",
    "order 953013749 shipped",
    "invoice 4550997810720801 paid",
    "number 2353820953013742 is wrong",
    "serial 9890149938096981 only",
    "tracking 1234567890123 lost",
    "isbn 978-3-16-148410-0 printed",
    "on 12.05.2024 at 10:30",
    "from 2024-05-12 until 2024-06-01",
    "about 1,200 units",
    "costs 19.99 a month",
    "token 473a0a5afa59a0df9c0d8d3cd5867fe7 set",
    "follow @example there",
    "at 5 @ 3 each",
    "room 212-55 upstairs",
    "pages 100-120 missing",
    "score 3-2 after 90 minutes",
    "win32 and x86_64 builds",
    "1 2 3 4 5 6 7 8",
    "(12) and (13) below",
    "part 555-0147-99 sold",
    "id 212-555-0199 unknown",
    "953013749 4550997810720801 both wrong",
    "4550997810720801 2353820953013742 none",
    "5 %20 codes 404 500",
    "cc by nc 4.0 text",
    "item 7 7 7 7",
    "sum (212) 555 units",
    "row 33 (415) 12-3456",
]

"""Sentences made up to train the personal-data model; all data in them are invented.

``{kind:...}`` marks personal data in a form that strict patterns miss.
"""

SENTENCES = """
write to {email:anna at example dot com} before noon
you can reach {email:j.smith (at) example.org} at any time
mail {email:paul [at] example [dot] net} and wait for a reply
her address is {email:maria.lopez(at)example.es} since may
contact {email:info at shop dot example dot com} for prices
escribe a {email:luis arroba example punto es} por favor
bitte an {email:hans at example punkt de} schreiben
send it to {email:sales[at]example.com} or to the office
we look at the sea and at the hills
she was at home at ten and at work at noon
the dot on the map is at the wrong place
a red dot means that the shop is open
the handle @anna is taken and so is @paul_92
meet @maria at the gate
call {phone:(555) 123-4567} after six
my number is {phone:555-123-4567} or leave a note
phone {phone:555.123.4567} and ask for tom
tel {phone:0171 234 5678} in the evening
ring {phone:(020) 7946 0958} to book a table
telefon {phone:030 1234 5678} oder per post
reach us under {phone:0049 30 1234567} on weekdays
the fax is {phone:(555) 765-4321} as before
the host {ip:2001:db8::8a2e:370:7334} was down
server {ip:fe80::1ff:fe23:4567:890a} answers again
traffic from {ip:2001:db8:85a3::8a2e:370:7334} was blocked
my card {card:4111.1111.1111.1111} has expired
paid by visa {card:5500/0000/0000/0004} on monday
card number {card:4111_1111_1111_1111} was charged
reach us at {phone:+1 (555) 123-4567} {card:4111111111111111} until may
the {phone:+1 (555) 987-6543} {card:5500000000000004} of the shop
at noon {card:4111111111111111} {phone:+1 (555) 246-8101} and later
then {phone:+44 20 7946 0958} {ip:10.20.30.40} was noted
with at at at of and at the at all
it is at at the end of at last
from from from 2 to from from 3 from
order 4492817 was sent on 12.04.2021 at 10:45
in 1984 there were 12,500 people and 3 schools
between 1990 and 2005 prices rose by 2.5 percent
invoice 2021-00417 over 99.50 is open
version 2.0.1 came out after 1.9.12 in march
the train leaves at 22:10 and arrives at 06:35
chapter 12 verse 3 and chapter 14 verse 9
item 9807915762804491 and item 4845168114407328 are in stock
a b c 123456789012 d e f 98765 g h
key a94a8fe5ccb19ba61c4c0873d391e987982fbbd3 was revoked
token = "9233A8ECF7C5B09FE5949719B6B82BC4" in the file
license version 2.0 and version 3 of the text
page 11 of 320 has a table with 4 rows
0.5 1.5 2.5 3.5 and 10 20 30 40 are the values
on 2021-03-04 we met 14 friends at 7 pm
the ratio was 16:9 and then 4:3 again
under cc by 4.0 and cc by-nc 3.0 terms
room 101 is next to room 102 on floor 1
pump12 valve7 gear31 belt44 and wheel8 are in stock
a1 b22 c3 d45 e6 f78 g9 h10
12 45 7 33 81 90 4 66 23 18 57 71
104 233 871 450 962 318 775 640
"""

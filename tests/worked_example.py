"""A synthetic dataset of 13 order records, small enough to verify the full report by hand.

With a cutoff of 2025-01-01, deduplication keeps these records (external_id, id, reason):

    A  1  a delivered record takes precedence over a later update
    B  4  has the latest delivered_at
    C  6  has the latest updated_at, and neither record is delivered
    D  8  exactly on the cutoff; the higher-ranked record 7 is one second before it
    E  9  tied on delivered_at and updated_at, so the lower id breaks the tie
    F 11  ranks first but has no order lines, so F is not reported
    G 13  dated after the report date and cancelled, but still reported

Every order line that must be excluded from the report has a sentinel revenue of 999.00.
"""

from datetime import date
from pathlib import Path

from marginbook import ReportWindow

WINDOW = ReportWindow(date(2025, 4, 1), days=90)

FILES = {
    "sellers.csv": "id,name\n1,North\n2,South\n3,Idle\n",
    "orders.csv": """\
id,external_id,date,channel,seller_id,status,updated_at,delivered_at
1,A,2025-02-01T10:00:00,web,1,delivered,2025-02-02T00:00:00,2025-02-05T00:00:00
2,A,2025-02-03T10:00:00,market,2,paid,2025-03-01T00:00:00,
3,B,2025-02-10T10:00:00,web,1,delivered,2025-03-05T00:00:00,2025-02-12T00:00:00
4,B,2025-02-10T11:00:00,market,2,delivered,2025-02-11T00:00:00,2025-02-15T00:00:00
5,C,2025-03-01T10:00:00,web,1,created,2025-03-02T00:00:00,
6,C,2025-03-01T09:00:00,web,1,paid,2025-03-03T00:00:00,
7,D,2024-12-31T23:59:59,web,1,delivered,2025-01-02T00:00:00,2025-01-05T00:00:00
8,D,2025-01-01T00:00:00,desk,99,created,2025-01-01T05:00:00,
9,E,2025-03-10T10:00:00,desk,,shipped,2025-03-11T00:00:00,
10,E,2025-03-10T10:00:00,web,1,paid,2025-03-11T00:00:00,
11,F,2025-03-15T10:00:00,web,2,delivered,2025-03-16T00:00:00,2025-03-20T00:00:00
12,F,2025-03-15T11:00:00,web,2,paid,2025-03-16T00:00:00,
13,G,2025-04-05T10:00:00,market,2,cancelled,2025-04-06T00:00:00,
""",
    "order_items.csv": """\
order_id,sku,qty,revenue,cost
1,BED-1,2,300.00,200.00
1,BED-1,1,150.00,100.00
2,RUG-1,1,999.00,1.00
3,RUG-2,1,999.00,1.00
4,DESK-1,1,80.00,100.00
5,RUG-3,1,999.00,1.00
6,LAMP-1,0,0.00,0.00
7,RUG-4,1,999.00,1.00
8,RACK-1,-1,-130.00,-100.00
9,SOFA-1,-1,0.00,-70.00
10,RUG-5,1,999.00,1.00
12,RUG-6,1,999.00,1.00
13,BED-2,3,390.50,300.00
77,RUG-7,1,999.00,1.00
""",
}


def write_files(folder: Path, files: dict[str, str] = FILES) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)

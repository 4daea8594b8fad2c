"""A dataset of three stations and two exports, small enough to compute expected results by hand.

All stations and trips are synthetic.
"""

from tests.support.builders import make_feed_body

# Latin-1 encoded, with a legacy membership header, an unknown column and no electric bike column.
_YEARLY_EXPORT = (
    "Departure,Return,Bike,Departure station,Return station,Formula,Covered distance (m),"
    "Duration (sec.),Departure temperature (°C),Account\n"
    "2017-12-31 08:05:00,2017-12-31 08:15:00,1,0001 Alder,0002 Birch,Annual,1000,600,4,a1\n"
    "2017-12-31 08:50:00,2017-12-31 09:10:00,2,0001 Alder,0003 Café,Day,3000,1200,5,a2\n"
    "2017-12-31 08:55:00,2017-12-31 09:00:00,3,0002 Birch,,Day,500,300,5,a3\n"
)

# The rows for bikes 1 and 3 duplicate trips in the yearly export; bike 6 has no valid departure.
_MONTHLY_EXPORT = (
    "Bike, Departure ,Return,Electric bike,Departure station,Return station,Membership type,"
    "Covered distance (m),Duration (sec.)\n"
    "1,2017-12-31 08:05:00,2017-12-31 08:15:00,TRUE,0001 Alder,0002 Birch,Annual,9999,600\n"
    "3,2017-12-31 08:55:00,2017-12-31 09:00:00,FALSE,0002 Birch,0001 Alder,Day,500,300\n"
    "4,2017-12-31 08:20:00,2017-12-31 08:30:00,TRUE,0002 Birch,0001 Alder,Annual,oops,600\n"
    "5,2018-01-01 23:30:00,,TRUE,Alder,0002 Birch,,2000,900\n"
    "6,not a time,2018-01-01 10:00:00,FALSE,0001 Alder,0002 Birch,Day,100,60\n"
)

EXPORTS = {
    "trips_2017.csv": _YEARLY_EXPORT.encode("latin-1"),
    "trips_2018-01.csv": _MONTHLY_EXPORT.encode(),
    "trips_2016.xls": b"\xd0\xcf\x11\xe0",
}

FEED = make_feed_body(("Alder", -123.125, 49.25), ("Birch", -123.0625, 49.28125))

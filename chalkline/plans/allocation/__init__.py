"""Room allocation: requests, repacking, room swaps and timetable optimization."""

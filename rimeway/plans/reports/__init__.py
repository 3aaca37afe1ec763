"""Temperature reports by route, calendar and timetable."""

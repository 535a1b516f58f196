"""The published reports: the state map, the monthly trend, retention and the latest day."""

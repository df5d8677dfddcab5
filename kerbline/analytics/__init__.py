"""Parking usage reports: stays, occupancy, availability and their geographic distribution."""

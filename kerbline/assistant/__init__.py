"""Chat assistant log processing: parsing stored replies and batch question answering."""

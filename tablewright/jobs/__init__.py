"""Domain jobs built from the operators: logs, sales, hr, ecommerce, retail, supplements, audiobooks,
bank, countries, smartphones and energy. Each module reads its tables with declared schemas,
exposes one function per report and an entry point that writes all of its outputs."""

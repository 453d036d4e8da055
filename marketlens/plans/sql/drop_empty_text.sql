-- Sections with present, non-empty text.
SELECT * FROM filing_sections WHERE length(text) > 0

-- A table as it comes back from CSV, which cannot tell empty text from null.
SELECT if(COLUMNS(*)::TEXT = '', NULL, COLUMNS(*)) FROM exported

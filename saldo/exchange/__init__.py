"""Export the trial balance as delimited text, import edited copies and validate the edits."""

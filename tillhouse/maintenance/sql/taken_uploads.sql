-- Stands for whichever uploads another statement puts in the place of chosen_uploads.
SELECT * FROM chosen_uploads

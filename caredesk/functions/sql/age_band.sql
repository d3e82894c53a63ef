if($1 <= 24, 'Youth', if($1 <= 44, 'Adult', if($1 <= 64, 'Middle-Aged', 'Senior')))

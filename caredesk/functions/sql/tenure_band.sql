if($1 <= 179, 'New', if($1 <= 1095, 'Regular', 'Loyal'))

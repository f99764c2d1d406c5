replace(strftime($1, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')

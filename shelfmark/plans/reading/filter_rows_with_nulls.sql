select catalog_id, dataset_id, member_id, instrument, price, volume, currency, venue
from series_rows
where ((venue is null or venue not in ('harbor', 'uptown', 'auction')) and price != 100 and volume < 200)
    or (currency = 'DUC' and price > 150 and not isnan(price))
    or (currency in ('ESK', 'FLN') and price >= 0 and not isnan(price) and volume <= 50)

"""Common personal names by script, used to detect names in text and to generate pseudonyms."""

from __future__ import annotations

from typing import NamedTuple


class NameLists(NamedTuple):
    """Name data for one script. Each field is a whitespace-separated word list."""

    female: str
    male: str
    family: str
    syllables: str
    """Used to generate synthetic names when the listed names are already in use."""
    female_endings: str
    male_endings: str
    family_endings: str


# Keyed by Unicode script. Names that are also common words, such as Mark or Rose, are excluded.
NAMES_BY_SCRIPT = {
    "Latin": NameLists(
        female="""Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma
            Françoise Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía
            Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan""",
        male="""Alejandro Andreas Andrew Antonio Bernard Brian Carlos Charles Christopher Daniel David Diego Edward
            François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Lukas Manuel
            Matthew Michael Miguel Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William""",
        family="""Anderson Becker Brown Clark Davis Dubois Durand Fernández Fischer García González Harris Hoffmann
            Johnson Jones Laurent Lefebvre López Martínez Miller Moreau Müller Robinson Rodríguez Sánchez Schmidt
            Schneider Smith Taylor Thompson Wagner Walker Weber Williams Wilson""",
        syllables="ba bel ca cor da del fa fen ga gil ha jo ka lin lo ma mer na nor pa ra ro sa sil ta tor va vel",
        female_endings="a elle ia ina issa",
        male_endings="an ert ian o us",
        family_endings="berg ez ford ley mann son ton",
    ),
    "Cyrillic": NameLists(
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        family="Волков Иванов Козлов Кузнецов Лебедев Морозов Новиков Петров Попов Смирнов Соколов",
        syllables="бо ва ве го да за ки ла ле ми не ра ро са си та",
        female_endings="ана ина мира слава",
        male_endings="дан мир слав тий",
        family_endings="лев нин нов ров",
    ),
    "Greek": NameLists(
        female="Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        male="Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
        family="Αντωνίου Βασιλείου Γεωργίου Δημητρίου Νικολάου Οικονόμου",
        syllables="βα δη θε κα λε μα νι πα ρο σα τι φι",
        female_endings="λία νίκη τρα",
        male_endings="κος νης τας",
        family_endings="δου λου νίου",
    ),
}

# Titles indicating that the following words are a name.
FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra госпожа г-жа κυρία".split()
MALE_TITLES = "Herr Monsieur Mr Señor Sir Sr господин г-н κύριος".split()
NEUTRAL_TITLES = "Dr Mx Prof".split()


def listed(field: str) -> list[str]:
    """Return the words in the given ``NameLists`` field across all scripts."""
    return [
        word
        for names in NAMES_BY_SCRIPT.values()
        for word in getattr(names, field).split()
    ]

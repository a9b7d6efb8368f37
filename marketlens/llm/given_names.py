"""Common given names by script and gender. Names that are months or frequent verbs are left out."""

GIVEN_NAMES = {
    "latin female": """Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amina Amy Ana Andrea Angela
        Angelina Anita Anja Ann Anna Anne Annette Annie Antonia Astrid Ayesha Barbara Beatrice Beatriz Bianca Birgit Brenda Brigitte Camila Camille
        Carla Carmen Carol Caroline Carolyn Catherine Cecilia Charlotte Chiara Chloe Christina Christine Cindy Claire Clara Claudia Cristina
        Cynthia Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Elena Elisabeth Elizabeth Ella Ellen Elsa Emily
        Emma Erika Esther Eva Evelyn Fatima Fernanda Fiona Florence Frances Francesca Franziska Gabriela Gabriele Giulia Gloria Grace Greta Hannah
        Heather Heidi Heike Helen Helena Helga Ines Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jean Jennifer Jessica
        Joan Joanna Josephine Joyce Juana Judith Judy Julia Juliana Julie Karen Karin Katarzyna Kate Katharina Katherine Kathleen Katja Kelly
        Kimberly Kristin Larissa Laura Lauren Leila Leonie Leticia Lena Linda Lisa Lucia Lucy Luisa Lynn Magdalena Manuela Margaret Margarita Maria
        María Mariana Marie Marina Marta Martha Martina Mary Megan Melissa Mercedes Michelle Mia Monica Monika Nancy Natalia Natalie Nathalie Nicole
        Nina Nora Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rita Rosa Rosemary Ruth Sabine Samantha Sandra
        Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Tamara Tanja Tatiana Teresa
        Theresa Tiffany Ursula Valentina Valerie Vanessa Vera Veronica Victoria Virginia Wendy Yolanda Yvonne Zofia""",
    "latin male": """Aaron Abdul Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander Alfred Ali Álvaro Andre André Andreas
        Andrés Andrew Andrzej Anthony Antoine Anton Antonio Arnold Arthur Arturo Benjamin Bernard Bernd Björn Brandon Brian Bruce Bruno Carl Carlos
        Charles Christoph Christophe Christopher Claude Craig Daniel Dave David Dennis Diego Dieter Dietmar Dirk Dmitri Donald Douglas Eduardo Edward
        Emil Emmanuel Enrique Eric Erik Ernst Ethan Eugene Felix Fernando Florian Francesco Francis Francisco François Frank Franz Fred Frederick
        Friedrich Fritz Gabriel Gary Georg George Gerald Gerhard Giovanni Giuseppe Gonzalo Gregory Guillaume Günter Gustavo Hans Harald Harold Harry
        Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Ian Ibrahim Ignacio Ivan Jack Jacob Jacques Jaime James Jan Jason
        Javier Jeffrey Jens Jeremy Jerome Jesse Jesús Jim Joachim Joao João Joe Joel Johann Johannes John Jonathan Jordan Jorge José Jose Joseph Joshua
        Juan Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Krzysztof Kurt Lars Larry Laurent Lawrence Leo Leonardo Lorenzo Louis Luca Lucas Luigi
        Luis Luiz Lukas Manfred Manuel Marc Marco Marcos Mario Mark Markus Martin Mateo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel
        Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Nikolai Noah Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Paulo Pedro Peter
        Philip Philippe Pierre Piotr Rafael Rainer Ralf Ralph Ramón Raúl Raymond Ricardo Richard Robert Roberto Roger Roland Rolf Ronald Roy Rudolf
        Russell Ryan Salvador Samuel Scott Sean Sebastian Sergio Simon Stefan Stephan Stephen Steve Steven Sven Thomas Tim Timothy Tobias Tom Tomasz
        Tyler Uwe Victor Vincent Vladimir Walter Werner William Willy Wolfgang Xavier Yusuf Yves Zachary""",
    "cyrillic female": """Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина
        Елена Елизавета Жанна Зинаида Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина
        Оксана Олена Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    "cyrillic male": """Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил
        Никита Николай Олег Павел Пётр Петр Роман Руслан Семён Сергей Станислав Степан Тарас Тимофей Фёдор Юрий Яков Ярослав""",
    "greek female": """Αγγελική Αικατερίνη Αλεξάνδρα Άννα Αναστασία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία Ευαγγελία Ευγενία Ιωάννα Κατερίνα
        Κωνσταντίνα Μαρία Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή Σοφία Στυλιανή Φωτεινή Χριστίνα Χρυσούλα""",
    "greek male": """Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Αντώνιος Βασίλειος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας
        Θανάσης Θεόδωρος Ιωάννης Κώστας Κωνσταντίνος Μανώλης Μιχάλης Μιχαήλ Νίκος Νικόλαος Παναγιώτης Παύλος Πέτρος Σπύρος Σταύρος Στέλιος Χρήστος""",
}

NAMES = {group: sorted({name.lower() for name in names.split()}) for group, names in GIVEN_NAMES.items()}
GROUP = {name: group for group, names in NAMES.items() for name in names}
